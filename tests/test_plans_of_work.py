"""Jobs that plan further work: what to fetch again, what to score, what to learn."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from compare import assert_same
from jobsift import schemas
from jobsift.operators import attempts, reports, scoring
from jobsift.operators import queue as queue_ops
from jobsift.plans import harvest, queue
from jobsift.plans import scoring as scoring_jobs
from jobsift.session import work_dir
from jobsift.sinks.runlog import RunLog
from jobsift.sources.tables import read_table

DAY = dt.datetime(2026, 5, 1)


def _counts(spark, name):
    """The latest reported counts of a job."""
    newest = max(glob.glob(f"{work_dir(spark).removeprefix('file:')}/jobsift/reports/{name}/*/*.json"),
                 key=os.path.getmtime)
    with open(newest) as f:
        return json.loads(f.readline())


def test_queue_jobs_count_what_they_change(spark, sf_small):
    before = {r.status: r["count"] for r in read_table(spark, sf_small, "job_queue").groupBy("status").count().collect()}
    after = queue.queue_reset(spark, sf_small)
    assert _counts(spark, "queue_reset") == {"processing": before["processing"], "error": before["error"]}
    assert after.where("status = 'pending'").count() == sum(before[s] for s in ("pending", "processing", "error"))
    for job, name in ((queue.queue_prefilter, "queue_prefilter"), (queue.queue_refilter, "queue_refilter")):
        kept = job(spark, sf_small).where("status = 'pending'").count()
        found = _counts(spark, name)
        assert found["kept"] == kept and sum(found.values()) == before["pending"]


def test_host_fetch_plan(spark, sf_mid):
    assert_same(queue.host_fetch_plan(spark, sf_mid), queue.HOST_FETCH_PLAN_SQL, sf_mid)


def test_sync_states_and_requeue(spark):
    offers = spark.createDataFrame([("a", DAY), ("b", DAY), ("c", DAY), ("d", None)],
                                   "url string, fetched_at timestamp")
    entries = spark.createDataFrame([("a", DAY + dt.timedelta(1)), ("b", DAY), ("d", DAY)],
                                    "url string, lastmod timestamp")
    states = queue_ops.sync_states(offers, entries)
    assert {r.url: r.state for r in states.collect()} == {
        "a": "changed", "b": "current", "c": "gone", "d": "current"}
    rows = [{**dict.fromkeys(schemas.QUEUE_COLUMNS), "url": u, "status": s}
            for u, s in (("a", "done"), ("b", "done"), ("e", "error"))]
    again = queue_ops.requeue(spark.createDataFrame(rows, schemas.QUEUE), offers.where("url <> 'b'"))
    assert {r.url: r.status for r in again.collect()} == {"a": "pending", "b": "done", "e": "error"}


def test_attempts_of_a_batch_follow_the_claim_order(spark, sf_small):
    logged = harvest.harvest_batch(spark, sf_small, n=50).orderBy("attempted_at", "attempt_id")
    claimed = read_table(spark, sf_small, "job_queue").where("status = 'pending'").orderBy(
        *harvest.claim_order()).limit(50)
    assert [r.url for r in logged.collect()] == [r.url for r in claimed.collect()]


def test_streaks_of_attempts_with_one_time(spark):
    rows = [(i, "r", f"u{i}", "h", DAY, "fail", "error", None,
             None if i == 4 else "http_fetch_failed", None, None) for i in range(9)]
    found = attempts.failure_streaks(spark.createDataFrame(rows, schemas.ATTEMPTS), chunk_rows=2)
    assert [r.streak for r in found.orderBy("attempt_id").collect()] == [1, 2, 3, 4, 0, 1, 2, 3, 4]


def test_harvest_batch_summary_adds_up(spark, sf_small):
    rows = harvest.harvest_batch_summary(spark, sf_small).orderBy("batch").collect()
    pending = read_table(spark, sf_small, "job_queue").where("status = 'pending'").count()
    assert sum(r.urls for r in rows) == pending and [r.batch for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        assert r.urls == r.fetch_failed + r.errors + r.low_score + r.filtered + r.done
        assert r.new_offers + r.updated_offers == r.filtered + r.done


def test_skill_gaps(spark):
    offers = spark.createDataFrame([
        ("a", ["Python", " python "], 4, ["Python ", "Go", None, " "]),
        ("b", None, 8, ["go"]), ("c", ["GO", "go"], None, ["rust"])],
        "url string, stack array<string>, score int, missing array<string>").select(
        "url", "stack", F.struct("score", F.col("missing").alias("missing_skills")).alias("matching_score"))
    assert sorted(map(tuple, reports.skill_gaps(offers).collect())) == [
        ("go", 2, 6.0, 1), ("python", 1, 4.0, 1)]


def test_scoring_resumes_without_repeated_calls(spark, sf_small, tmp_path):
    calls = tmp_path / "calls"
    prompts = spark.createDataFrame([(f"u{i}", f"p{i}") for i in range(7)], "url string, prompt string")

    def factory(stop_at=None):
        def model(prompt):      # a stand-in for the test, which notes every call
            if prompt == stop_at:
                raise SystemExit("stopped")
            with open(calls, "a") as f:
                f.write(prompt + "\n")
            return '{"score": 5}'
        return model

    log = RunLog.fresh(spark, "t_replies")
    try:
        scoring.send_prompts(prompts, lambda: factory("p4"), log, pause_s=0, calls=2)
        raise AssertionError("the run should have stopped")
    except Exception as stopped:
        assert "should have stopped" not in str(stopped)
    replies = scoring.send_prompts(prompts, factory, log, pause_s=0, calls=2)
    assert sorted(r.url for r in replies.collect()) == [f"u{i}" for i in range(7)]
    assert sorted(calls.read_text().split()) == [f"p{i}" for i in range(7)]


def test_quota_errors_name_the_pause():
    assert scoring.pause_after(None) == scoring.CALL_PAUSE_S
    assert scoring.pause_after("429 quota exceeded; retry in 12.5s") == 12.5
    assert scoring.pause_after("quota exceeded") == scoring.QUOTA_PAUSE_S


def test_resume_scoring_reuses_stored_replies(spark, sf_small):
    states = {r.url: r for r in scoring_jobs.resume_scoring(spark, sf_small).collect()}
    usable = {r.url for r in scoring_jobs.parse_model_replies(spark, sf_small).collect()}
    assert states and all((r.state == "reused") == (u in usable) == (r.score is not None)
                          for u, r in states.items())
    assert all((r.state == "new") == (r.calls == 0) for r in states.values())


def test_resumed_scoring_pays_for_no_reply_twice(spark, sf_small):
    log = RunLog.fresh(spark, "model_replies")
    # Invented replies tell which of the two runs asked for them.
    for run in ("first", "second"):
        scoring_jobs.resume_scoring(spark, sf_small, lambda run=run: lambda prompt: run, pause_s=0, log=log)
    replies = log.union_of("replies", None).collect()
    assert replies and {r.reply for r in replies} == {"first"}


def test_tables_are_filtered_and_pruned_in_the_scan(spark, sf_small):
    df = read_table(spark, sf_small, "job_queue", ["url"], where="status = 'pending'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status,pending)" in plan and "ReadSchema: struct<url:string,status:string>" in plan
    assert df.columns == ["url"] and df.count() == read_table(spark, sf_small, "job_queue").where("status = 'pending'").count()


def test_sitemap_entries_are_not_broadcast_to_offers(spark, sf_small, capsys):
    offers, queued = (read_table(spark, sf_small, t) for t in ("job_offers", "job_queue"))
    states = queue_ops.sync_states(offers, queue.import_entries(spark, sf_small))
    for joined in (states, queue_ops.requeue(queued, offers)):
        joined.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
