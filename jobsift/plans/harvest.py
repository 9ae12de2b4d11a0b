"""Harvest jobs: one claimed batch, the drain of the whole queue and the
refresh of incomplete scored offers.

Pages come from the fetched-pages table (the latest usable HTML per URL; a
URL without one is a failed fetch) or, for a batch, from an injected live
fetcher.  Each job writes the next snapshots of the queue and the offers plus
its part of the attempt log and never overwrites a table it read.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.functions import text
from jobsift.operators import extract, harvest, ranking, spreading
from jobsift.operators import fetch as fetch_ops
from jobsift.operators import queue as q
from jobsift.operators import rules as r
from jobsift.operators.attempts import host_runs
from jobsift.plans.queue import BATCH_SIZE, NOW
from jobsift.plans.rules import load_rules
from jobsift.sinks import files
from jobsift.sinks.runlog import RunLog
from jobsift.sources.tables import read_table

RUN_ID = "harvest-2027-01-01"
MIN_FIELDS = 3
# A crash repeats at most one drain round.  Each has a fixed cost, so a long queue gets larger rounds, not more.
DRAIN_BATCH = 50_000
DRAIN_ROUNDS = 8
# Failed fetches in a row after which a run gives up on a host.
HOST_STOP = 5


def claim_order() -> list[Column]:
    """Pending URLs are claimed by age, then url."""
    return [F.col("added_at").asc_nulls_last(), F.col("url").asc()]


def page_archive_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest usable fetch of every URL (the offline fetcher's store)."""
    return extract.latest_pages(read_table(spark, tables_dir, "job_pages"))


def archive_fetch(pages: DataFrame, max_urls: int | None = None):
    """Fetch step that looks batch URLs up in the fetched pages: the latest
    usable page of each batch URL, found after filtering the page scan to
    the batch (:func:`jobsift.operators.extract.rows_for_urls`)."""
    def fetch(batch: DataFrame, log: RunLog, step: int) -> DataFrame:
        archive = extract.latest_pages(extract.rows_for_urls(pages, batch, max_urls))
        return harvest.fetch_from_archive(batch, archive)
    return fetch


def live_fetch(fetcher_factory, min_interval_s: float = 0.0, slots_per_host: int = 4,
               stop_after: int | None = HOST_STOP):
    """Fetch step that requests batch URLs with an injected fetcher.  The
    fetched pages are written once (they also archive the HTML) and read
    back, so no later evaluation repeats a request.  URLs of hosts given up
    after ``stop_after`` failures in a row are not among the fetches."""
    def fetch(batch: DataFrame, log: RunLog, step: int) -> DataFrame:
        pages = fetch_ops.fetch_pages(batch.select("url", "attempted_at"), fetcher_factory,
                                      min_interval_s=min_interval_s, slots_per_host=slots_per_host,
                                      stop_after=stop_after, order=[F.col("attempted_at"), F.col("url")])
        _, pages = log.write(pages, "fetched", step)
        return batch.join(pages, "url").withColumn("attempted_at", F.col("fetched_at"))
    return fetch


def run_batch(queue: DataFrame, offers: DataFrame, fetch, ruleset: r.RuleSet,
              n: int, now: dt.datetime, run_id: str, log: RunLog, step: int) -> dict[str, str]:
    """Claim ``n`` pending URLs, fetch them, harvest them and write the
    step's outcomes, attempts, queue and offers; returns the snapshot paths.

    The outcomes are written first: the DOM pass runs once and the three
    tables derive from that file, not from a re-parse.
    """
    batch, _ = q.claim(queue, n, now)
    batch = ranking.global_rank(batch.select("url", "added_at", "lastmod", "lastmod_raw"),
                                claim_order(), "claim_rank")
    fetched = fetch(batch.select("url", "lastmod", "lastmod_raw",
                                 harvest.in_claim_order(now).alias("attempted_at")), log, step)
    outcomes = harvest.harvest_outcomes(fetched, ruleset, run_id, F.col("attempted_at"), MIN_FIELDS)
    out_path, outcomes = log.write(outcomes, "outcomes", step)
    attempts = harvest.attempts_of(outcomes)
    att_path, attempts = log.write(attempts, "attempts", step)
    offers_next = harvest.upsert_offers(offers, harvest.latest_extractions(outcomes), now)
    off_path, _ = log.write(offers_next, "offers", step)
    # Claimed URLs that were not tried, as their host was given up, are still pending in the old queue.
    queue_next = q.apply_outcomes(queue, attempts)
    q_path, _ = log.write(queue_next, "queue", step)
    return {"outcomes": out_path, "attempts": att_path, "offers": off_path, "queue": q_path}


def harvest_batch(spark: SparkSession, tables_dir: str, n: int = BATCH_SIZE,
                  fetcher_factory=None, min_interval_s: float = 0.0) -> DataFrame:
    """Harvest the next claimed batch: fetch, extract, gate, classify, log the
    attempts, store offers and update the queue.  Pages come from the page
    archive, or from ``fetcher_factory`` (see :mod:`jobsift.operators.fetch`)
    when one is given.  Returns the batch's attempt rows; the queue and offer
    snapshots are named in the run's commit record."""
    log = RunLog.fresh(spark, "harvest_batch")
    fetch = (live_fetch(fetcher_factory, min_interval_s) if fetcher_factory
             else archive_fetch(read_table(spark, tables_dir, "job_pages"), max_urls=n))
    paths = run_batch(read_table(spark, tables_dir, "job_queue"),
                      read_table(spark, tables_dir, "job_offers"), fetch,
                      load_rules(spark, tables_dir), n, NOW, RUN_ID, log, step=0)
    log.commit(0, paths)
    return log.read(paths["attempts"], schemas.ATTEMPTS)


def plan_rounds(queue: DataFrame, archive: DataFrame, size: int) -> DataFrame:
    """Pending URLs with the drain round that claims them and their fetch.

    A harvest never returns a URL to ``pending`` and a drain adds none, so
    the URLs round ``k`` claims are fixed in advance: the ``k``-th run of
    ``size`` URLs in claim order (``added_at``, nulls last, then url).  The
    claim order is numbered by a distributed rank (range-partitioned sort and
    per-partition offsets), not by one window partition.  Each URL carries
    its archived page (null: a failed fetch), so a round reads only its own
    rows.
    """
    pending = queue.where(F.col("status") == "pending").select("url", "added_at", "lastmod",
                                                               "lastmod_raw")
    ranked = ranking.global_rank(pending, claim_order(), "claim_rank")
    rounds = ranked.select("url", "lastmod", "lastmod_raw", "claim_rank",
                           F.ceil(F.col("claim_rank") / F.lit(size)).cast("long").alias("round"))
    return harvest.fetch_from_archive(rounds, archive)


def round_size(pending: int) -> int:
    """URLs in each round of a drain of ``pending`` URLs."""
    return max(DRAIN_BATCH, math.ceil(pending / DRAIN_ROUNDS))


def drain_queue(queue: DataFrame, offers: DataFrame, archive: DataFrame, ruleset: r.RuleSet,
                log: RunLog, now: dt.datetime = NOW, batch_size: int | None = None,
                stop_after: int | None = None, run_name: str = "drain") -> DataFrame:
    """Claim and harvest batches until no pending URL is left; returns the
    queue after the rounds committed so far (the final queue once all are).

    Batches are ``batch_size`` URLs (default: :func:`round_size`).  Attempts are timed from ``now`` by their
    place in the whole claim order, so the batch size changes nothing that is
    stored in the queue.  Step 0 of ``log`` stores the round of every pending URL with its fetch (:func:`plan_rounds`, partitioned by
    round).  Round ``k`` runs as ``{run_name}-{k}``: it reads only its own partition, harvests it and
    commits its outcomes.  The queue and offers are rewritten once, after the
    last round, from all outcomes, so the drain costs one pass over the
    tables however many rounds it has.  ``queue`` and ``offers`` are
    snapshots that are never overwritten; a restart passes the same ones
    with the same ``log`` and skips committed rounds.  ``stop_after`` ends
    the call after that many rounds (an orderly stop).
    """
    if log.last() is None:
        pending = queue.where(F.col("status") == "pending").count()
        batch_size = batch_size or round_size(pending)
        rounds = math.ceil(pending / batch_size)
        plan_path = log.path("plan", 0)
        # Hashing on (round, url) splits every round over the shuffle width,
        # so a round's parse runs on that many tasks without another shuffle.
        plan = plan_rounds(queue, archive, batch_size)
        (plan.repartition(spreading.parse_width(plan.sparkSession), "round", "url")
         .write.partitionBy("round").parquet(plan_path))
        log.commit(0, {"plan": plan_path}, {"batch_size": batch_size, "rounds": rounds})
    first = log.records()[0]
    rounds = int(first.params["rounds"])
    plan = log.spark.read.parquet(first.tables["plan"])
    done = log.committed_steps()
    ran = 0
    for k in range(1, rounds + 1):
        if k in done:
            continue
        if stop_after is not None and ran >= stop_after:
            break
        outcomes = harvest.harvest_outcomes(plan.where(F.col("round") == k).drop("round"),
                                            ruleset, f"{run_name}-{k:05d}",
                                            harvest.in_claim_order(now), MIN_FIELDS, spread_input=False)
        out_path, _ = log.write(outcomes, "outcomes", k)
        log.commit(k, {"outcomes": out_path})
        ran += 1
    return _drained_tables(log, queue, offers, rounds)


def _drained_tables(log: RunLog, queue: DataFrame, offers: DataFrame, rounds: int) -> DataFrame:
    """The queue after the committed rounds; once every round is committed,
    the final queue and offers are written (once) as step ``rounds + 1``."""
    last = log.last()
    if last.step == rounds + 1 and "queue" in last.tables:
        return log.read_table(last, "queue")
    outcomes = log.union_of("outcomes", None)
    if outcomes is None:
        return queue
    queue_now = q.apply_outcomes(queue, harvest.attempts_of(outcomes))
    if len(log.committed_steps()) < rounds + 1:
        return queue_now
    offers_final = harvest.upsert_offers(offers, harvest.latest_extractions(outcomes), None)
    q_path, queue_final = log.write(queue_now, "queue", rounds + 1)
    o_path, _ = log.write(offers_final, "offers", rounds + 1)
    log.commit(rounds + 1, {"queue": q_path, "offers": o_path})
    return queue_final


def drain_attempts(log: RunLog) -> DataFrame:
    """The attempt log of a drain: the attempts of its committed rounds."""
    return harvest.attempts_of(log.union_of("outcomes", None))


def queue_drain(spark: SparkSession, tables_dir: str, log: RunLog | None = None) -> DataFrame:
    """Harvest the whole queue, batch after batch, until nothing is pending;
    returns the final queue.  With the ``log`` of a stopped drain it goes on there."""
    queue = read_table(spark, tables_dir, "job_queue")
    # Only pages of pending URLs are grouped and stored with the plan.
    pages = extract.rows_for_urls(read_table(spark, tables_dir, "job_pages"),
                                  queue.where(F.col("status") == "pending"))
    return drain_queue(queue, read_table(spark, tables_dir, "job_offers"),
                       extract.latest_pages(pages), load_rules(spark, tables_dir),
                       log or RunLog.fresh(spark, "queue_drain"))


def harvest_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvest the whole queue and report, per thousand URLs claimed, how they
    ended and how many offers are new."""
    log = RunLog.fresh(spark, "harvest_batch_summary")
    queue_drain(spark, tables_dir, log)
    outcomes = log.union_of("outcomes", None)
    if outcomes is None:        # nothing was pending
        outcomes = spark.createDataFrame([], "url string, status string, error string, "
                                             "stored boolean, attempted_at timestamp")
    return harvest.batch_summary(outcomes, read_table(spark, tables_dir, "job_offers"),
                                 harvest.batch_of(NOW, BATCH_SIZE))


def harvest_with_host_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvest all pending URLs in runs that give up on a host after five failed fetches in a row and
    leave its other URLs to the next run.

    Returns the run that tried each URL.  The attempts, the queue (failed URLs as ``error``) and the
    offers after the last run are written as their next snapshots."""
    queue = read_table(spark, tables_dir, "job_queue")
    pending = read_table(spark, tables_dir, "job_queue", ["url", "added_at", "lastmod", "lastmod_raw"],
                         where="status = 'pending'")
    pages = extract.rows_for_urls(read_table(spark, tables_dir, "job_pages"), pending)
    found = pages.where(text.present("html")).select("url", F.lit(True).alias("fetched")).distinct()
    fetches = pending.join(found, "url", "left").withColumns({
        "fetched": F.coalesce("fetched", F.lit(False)), "host": F.lower(text.url_authority("url"))})
    runs = host_runs(fetches, claim_order(), threshold=HOST_STOP)
    runs = files.snapshot(ranking.global_rank(runs, [F.col("run").asc(), *claim_order()], "claim_rank"), "host_runs")
    outcomes = files.snapshot(harvest.harvest_outcomes(
        harvest.fetch_from_archive(runs, extract.latest_pages(pages)), load_rules(spark, tables_dir),
        F.format_string("host-stops-%05d", "run"), harvest.in_claim_order(NOW), MIN_FIELDS), "outcomes")
    attempts = files.snapshot(harvest.attempts_of(outcomes), "harvest_attempts")
    files.snapshot(q.apply_outcomes(queue, attempts), "job_queue")
    files.snapshot(harvest.upsert_offers(read_table(spark, tables_dir, "job_offers"),
                                         harvest.latest_extractions(outcomes), None), "job_offers")
    return runs.select("url", "host", "run", "fetched", "failures")


def recover_unknown_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers of job sites without an extractor, from the structured job postings in their pages.

    Returns every posting found.  Those with enough fields are stored in the next offers snapshot, where
    known offers keep their scores, and their URLs are ``done`` or ``filtered`` in the next queue snapshot."""
    pages = read_table(spark, tables_dir, "job_pages", where=extract.route("url") == extract.GENERIC)
    found = files.snapshot(extract.posted_offers(extract.latest_pages(pages)), "recovered_offers")
    complete = found.where("passed").withColumns({
        "lastmod": F.lit(None).cast("timestamp"), "lastmod_raw": F.lit(None).cast("string")})
    files.snapshot(harvest.upsert_offers(read_table(spark, tables_dir, "job_offers"), complete, NOW), "job_offers")
    judged = r.with_drop_reason(complete, load_rules(spark, tables_dir), "filter_reason")
    attempts = judged.select(
        "url", F.xxhash64("url").alias("attempt_id"), F.lit(NOW).cast("timestamp").alias("attempted_at"),
        F.when(F.col("filter_reason").isNull(), "done").otherwise("filtered").alias("status"), "filter_reason",
        F.lit(None).cast("string").alias("error"))
    files.snapshot(q.apply_outcomes(read_table(spark, tables_dir, "job_queue"), attempts), "job_queue")
    return found.select("url", "title", "company", "location", "salary", "posted_at", "description",
                        F.col("passed").alias("complete"))


def refresh_incomplete_offers(spark: SparkSession, tables_dir: str,
                              limit: int | None = None) -> DataFrame:
    """Re-extract every scored offer with incomplete details from its
    archived page and overwrite its fields, keeping scores; offers without a
    usable page are unchanged.  Returns the next offers snapshot."""
    offers = read_table(spark, tables_dir, "job_offers")
    targets = r.incomplete_scored(offers, limit=limit)
    pages = extract.rows_for_urls(read_table(spark, tables_dir, "job_pages"), targets, limit)
    next_offers, _ = harvest.refresh_offers(offers, targets, extract.latest_pages(pages))
    return files.snapshot(next_offers, "job_offers")
