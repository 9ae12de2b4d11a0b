"""The daily run: everything from new sitemaps to the ranking and the market report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.operators import extract, harvest, scoring
from jobsift.operators import queue as q
from jobsift.plans.harvest import drain_queue
from jobsift.plans.market import write_market_summary
from jobsift.plans.queue import NOW, import_entries
from jobsift.plans.ranking import write_ranking_csv
from jobsift.plans.rules import load_rules
from jobsift.plans.scoring import MODEL_NAME, SCORED_AT
from jobsift.sinks.runlog import RunLog
from jobsift.sources import sitemaps
from jobsift.sources.tables import read_table


def daily_update(spark: SparkSession, tables_dir: str, log: RunLog | None = None) -> DataFrame:
    """Import sitemaps, filter the queue, harvest all pending URLs, apply skips and model replies, then
    write the ranking and the market report.

    Returns what became of every URL of the queue.  The tables, reports and the list of damaged sitemap files
    are written under the folder of ``log``.  With the ``log`` of a stopped run, and the same input tables,
    finished steps and harvest rounds are not repeated.
    """
    log = log or RunLog.fresh(spark, "daily_update")
    ruleset = load_rules(spark, tables_dir)

    def table(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    def step(number: int, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        record = next((r for r in log.records() if r.step == number), None)
        if record is not None:
            return log.read_table(record, name)
        path, made = log.write(make(), name, number)
        log.commit(number, {name: path})
        return made

    step(1, "damaged_sitemaps", lambda: sitemaps.damaged_files(table("sitemap_files")))
    filtered = step(2, "queue", lambda: q.prefilter(
        q.upsert_queue(table("job_queue"), import_entries(spark, tables_dir), NOW), ruleset))

    rounds = RunLog(spark, f"{log.folder}/harvest")
    pages = extract.rows_for_urls(table("job_pages"), filtered.where(F.col("status") == "pending"))
    queue = drain_queue(filtered, table("job_offers"), extract.latest_pages(pages), ruleset, rounds, run_name="daily")
    last = rounds.last()
    harvested = rounds.read_table(last, "offers") if "offers" in last.tables else table("job_offers")
    outcomes = rounds.union_of("outcomes", None)
    attempts = step(3, "attempts", lambda: spark.createDataFrame([], schemas.ATTEMPTS) if outcomes is None
                    else harvest.attempts_of(outcomes))

    replies = scoring.parse_replies(table("model_replies"), MODEL_NAME, SCORED_AT)
    offers = step(4, "offers", lambda: scoring.merge_scores(
        scoring.apply_skips(harvested, table("skip_decisions")), scoring.latest_scores(replies)))
    write_ranking_csv(offers, log.path("ranking_csv", 5))
    write_market_summary(offers, log.path("market_summary", 5))
    return url_report(table("job_queue"), queue, attempts, offers)


def url_report(before: DataFrame, queue: DataFrame, attempts: DataFrame, offers: DataFrame) -> DataFrame:
    """Per URL of the ``queue`` after a run: its status before and after, the stage that it reached and the
    score of its offer."""
    tried = attempts.select("url", F.when(F.col("error") == harvest.FETCH_FAILED, "fetch_failed").otherwise(
        "harvested").alias("tried"))
    was_pending = F.coalesce("old_status", F.lit("pending")) == "pending"
    stage = F.when(~was_pending, "untouched").otherwise(F.coalesce("tried", F.lit("prefiltered")))
    return (queue.select("url", "status")
            .join(before.select("url", F.col("status").alias("old_status")), "url", "left")
            .join(tried, "url", "left")
            .join(offers.select("url", F.col("matching_score.score").alias("score")), "url", "left")
            .select("url", "old_status", stage.alias("stage"), "status", "score"))
