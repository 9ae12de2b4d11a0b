"""Harvest outcomes, offer upserts, the queue drain and the offer refresh,
on small tables built here (pages and offers are made up for the tests)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.operators import harvest
from jobsift.operators import queue as q
from jobsift.plans import harvest as jobs
from jobsift.plans.rules import load_rules
from jobsift.sinks.runlog import RunLog

NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2026, 5, 1, 12, 0)
JJ = "https://justjoin.example/offers/"
LONG = "Budujemy i utrzymujemy potoki danych dla zespołów analitycznych w całej firmie."


def _page(title, company=None, salary=None, location=None, description=None, stack=()):
    parts = [f"<h1>{title}</h1>"]
    if company:
        parts.append(f'<a class="company-name">{company}</a>')
    if salary:
        parts.append(f'<div data-cy="salary">{salary}</div>')
    if location:
        parts.append(f'<span data-cy="offer-location">{location}</span>')
    if description:
        parts.append(f'<div data-cy="offer-description">{description}</div>')
    if stack:
        parts.append('<ul class="stack">' + "".join(f"<li>{s}</li>" for s in stack) + "</ul>")
    return "<html><body>" + "".join(parts) + "</body></html>"


@pytest.fixture(scope="module")
def ruleset(spark, sf_small):
    return load_rules(spark, sf_small)


def _fetched(spark, rows):
    return spark.createDataFrame(
        [(u, h, T0, 1.5, None, None) for u, h in rows],
        "url string, html string, fetched_at timestamp, elapsed_s double, "
        "lastmod timestamp, lastmod_raw string")


def test_outcome_table(spark, ruleset):
    rows = [
        (JJ + "done", _page("Python Developer", "Acme", "100 PLN/hour", "Gdańsk", LONG)),
        (JJ + "senior", _page("Senior Python Developer", "Acme", "1 PLN", "Gdańsk", LONG)),
        (JJ + "nohtml", None),
        (JJ + "empty", ""),
        (JJ + "thin", _page("Python Developer")),
        ("https://other.example/x", "<h1>Python</h1><article>" + LONG + "</article>"),
        (None, _page("Python Developer", "Acme", "1 PLN", "Gdańsk", LONG)),
    ]
    out = harvest.harvest_outcomes(_fetched(spark, rows), ruleset, "run-t", F.lit(NOW))
    got = {r.url: r for r in out.collect()}
    assert len(got) == len(rows)
    d = got[JJ + "done"]
    assert (d.outcome, d.status, d.error, d.extraction_score, d.stored) == (
        "success", "done", None, 25 / 3, True)
    assert (d.title, d.company, d.location, d.host) == (
        "Python Developer", "Acme", "Gdańsk", "justjoin.example")
    s = got[JJ + "senior"]
    assert (s.outcome, s.status, s.filter_reason, s.stored) == (
        "success", "filtered", "level_senior", True)
    for u in ("nohtml", "empty"):
        r = got[JJ + u]
        assert (r.outcome, r.status, r.error, r.extraction_score, r.stored) == (
            "fail", "error", "http_fetch_failed", None, False)
    t = got[JJ + "thin"]
    assert (t.outcome, t.error, t.stored) == ("fail", "low_extraction_score:1/6", False)
    assert t.extraction_score == pytest.approx(10 / 6)
    g = got["https://other.example/x"]
    assert (g.source, g.outcome, g.error) == ("unknown", "fail", "low_extraction_score:2/6")
    n = got[None]
    assert (n.outcome, n.status, n.error, n.stored) == ("error", "error", "missing url", False)
    # one attempt id per fetch, stable across runs of the same batch
    again = harvest.harvest_outcomes(_fetched(spark, rows), ruleset, "run-t", F.lit(NOW))
    assert sorted(r.attempt_id for r in out.collect()) == sorted(
        r.attempt_id for r in again.collect())


def _offers(spark, rows):
    base = {c: None for c in schemas.OFFER_COLUMNS}
    return spark.createDataFrame([{**base, **r} for r in rows], schemas.OFFERS)


def test_upsert_overwrites_fields_and_keeps_scores(spark):
    score = {"score": 7, "justification": "ok", "missing_skills": ["SQL"], "model": "m",
             "scored_at": T0}
    old = _offers(spark, [
        {"url": "a", "title": "Old", "company": "OldCo", "salary": "1 PLN",
         "lastmod": T0, "fetched_at": T0, "created_at": T0, "matching_score": score,
         "skip_scoring": True, "skip_reason": "user_skip"},
        {"url": "b", "title": "Untouched", "fetched_at": T0, "created_at": T0},
    ])
    later = T0 + dt.timedelta(days=1)
    extracted = spark.createDataFrame([
        ("a", "justjoin", "New", None, None, "Sopot", ["Python"], "d", None, None, None, later),
        ("c", "rocketjobs", "Fresh", "Co", None, None, None, "d", "2026-01-01", T0, None, later),
    ], "url string, source string, title string, company string, salary string, "
       "location string, stack array<string>, description string, posted_at string, "
       "lastmod timestamp, lastmod_raw string, fetched_at timestamp")
    got = {r.url: r for r in harvest.upsert_offers(old, extracted, NOW).collect()}
    a = got["a"]
    assert (a.title, a.company, a.salary, a.location, a.stack) == (
        "New", None, None, "Sopot", ["Python"])
    assert (a.lastmod, a.created_at, a.fetched_at) == (T0, T0, later)
    assert a.matching_score.score == 7 and a.skip_scoring is True
    assert got["b"].title == "Untouched"
    c = got["c"]
    assert c.created_at == NOW.replace(tzinfo=None) and c.matching_score is None
    # an extraction older than the stored fetch is ignored when asked
    stale = extracted.withColumn("fetched_at", F.lit(T0 - dt.timedelta(days=1)))
    kept = {r.url: r for r in harvest.upsert_offers(old, stale, NOW, only_newer=True).collect()}
    assert kept["a"].title == "Old" and kept["c"].title == "Fresh"


def _queue(spark, n_pending):
    base = {c: None for c in schemas.QUEUE_COLUMNS}
    rows = [{**base, "url": f"{JJ}{i:03d}", "source": "feed", "status": "pending",
             "added_at": T0 + dt.timedelta(minutes=i), "last_seen": T0} for i in range(n_pending)]
    rows.append({**base, "url": JJ + "gone", "source": "feed", "status": "done",
                 "added_at": T0, "last_seen": T0, "done_at": T0})
    return spark.createDataFrame(rows, schemas.QUEUE)


def _archive(spark, n_pending):
    rows = []
    for i in range(0, n_pending, 2):  # every other URL has a usable page
        title = "Senior Data Engineer" if i % 4 == 0 else "Data Engineer"
        rows.append((f"{JJ}{i:03d}", _page(title, "Acme", "1 PLN", "Gdańsk", LONG), T0, 1.0))
    return spark.createDataFrame(rows, schemas.PAGES)


def _drain_rows(queue):
    return sorted(tuple(r) for r in queue.collect())


def test_drain_empties_queue_and_resumes(spark, ruleset):
    n = 11
    queue, archive = _queue(spark, n), _archive(spark, n)
    offers = _offers(spark, [])
    whole = jobs.drain_queue(queue, offers, archive, ruleset, RunLog.fresh(spark, "t_drain"),
                             batch_size=3)
    statuses = dict(whole.groupBy("status").count().collect())
    assert "pending" not in statuses and sum(statuses.values()) == n + 1
    assert statuses["error"] == n // 2  # URLs without a page failed to fetch
    # a stop after one round, then a restart from the same log
    log = RunLog.fresh(spark, "t_drain_stop")
    part = jobs.drain_queue(queue, offers, archive, ruleset, log, batch_size=3, stop_after=1)
    assert part.where("status = 'pending'").count() == n - 3
    resumed = jobs.drain_queue(queue, offers, archive, ruleset, log)
    assert _drain_rows(resumed) == _drain_rows(whole)
    assert jobs.drain_attempts(log).count() == n


def test_apply_outcomes_only_newer(spark):
    queue = _queue(spark, 1).where("status = 'pending'").withColumn(
        "processing_at", F.lit(T0).cast("timestamp"))
    old = spark.createDataFrame(
        [(1, "r", JJ + "000", "h", T0 - dt.timedelta(hours=1), "fail", "error", None,
          "http_fetch_failed", None, 1.0)], schemas.ATTEMPTS)
    assert q.apply_outcomes(queue, old).first().status == "error"
    assert q.apply_outcomes(queue, old, only_newer=True).first().status == "pending"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_harvest_batch_on_tables(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    attempts = jobs.harvest_batch(spark, d)
    pending = (jobs.read_table(spark, d, "job_queue").where("status = 'pending'")
               .count())
    assert attempts.count() == min(pending, jobs.BATCH_SIZE)
    assert attempts.select("attempt_id").distinct().count() == attempts.count()
    assert attempts.where("outcome = 'success' and status not in ('done', 'filtered')").count() == 0


def fake_site(pages):
    """An in-process stand-in for job sites (made up for the test): a page per
    known URL, 404 for others, an error for one URL, an empty 200 for one.
    Built inside a function so Python workers receive it by value."""

    def get(url):
        if url.endswith("/boom"):
            raise TimeoutError("made-up timeout")
        if url.endswith("/empty"):
            return 200, ""
        return (200, pages[url]) if url in pages else (404, "not found")

    return lambda: get


def test_live_fetch_statuses_and_pacing(spark):
    from jobsift.operators import fetch

    good = {JJ + "ok": _page("Data Engineer", "Acme", "1 PLN", "Gdańsk", LONG)}
    urls = [JJ + "ok", JJ + "missing", JJ + "boom", JJ + "empty"]
    batch = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r for r in fetch.fetch_pages(batch, fake_site(good),
                                               min_interval_s=0.01, slots_per_host=2).collect()}
    assert sorted(got) == sorted(urls)
    assert got[JJ + "ok"].html == good[JJ + "ok"]
    assert all(got[u].html is None for u in urls[1:])
    assert all(r.elapsed_s >= 0 and r.fetched_at is not None for r in got.values())


def test_harvest_batch_with_live_fetcher(spark, sf_small):
    queue = jobs.read_table(spark, sf_small, "job_queue")
    first = (queue.where("status = 'pending'").orderBy(F.col("added_at").asc_nulls_last(), "url")
             .limit(3).collect())
    pages = {r.url: _page("Data Engineer", "Acme", "1 PLN", "Gdańsk", LONG) for r in first[:2]}
    attempts = jobs.harvest_batch(spark, sf_small, n=3, fetcher_factory=fake_site(pages))
    got = {r.url: r.outcome for r in attempts.collect()}
    assert got == {first[0].url: "success", first[1].url: "success", first[2].url: "fail"}


def test_upsert_is_idempotent(spark, sf_small, ruleset):
    queue = jobs.read_table(spark, sf_small, "job_queue")
    offers = jobs.read_table(spark, sf_small, "job_offers")
    pages = jobs.read_table(spark, sf_small, "job_pages")
    fetched = pages.join(queue.select("url", "lastmod", "lastmod_raw"), "url", "left")
    extracted = harvest.latest_extractions(
        harvest.harvest_outcomes(fetched, ruleset, "run-i", F.lit(NOW))).cache()
    once = harvest.upsert_offers(offers, extracted, NOW).cache()
    twice = harvest.upsert_offers(once, extracted, NOW)
    cols = [c for c in schemas.OFFER_COLUMNS if c != "stack"]
    assert sorted(map(tuple, once.select(cols).collect()), key=repr) == sorted(
        map(tuple, twice.select(cols).collect()), key=repr)
    assert once.count() == once.select("url").distinct().count()
