"""URL-queue jobs: sitemap import, pre-filter, re-filter, reset, claim,
outcomes and the queue dashboards.

Jobs that change the queue write the next snapshot to a new folder under the
session's work folder and return it as read back; the snapshot that was read
is never overwritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import queue as q
from jobsift.plans.rules import load_rules
from jobsift.sinks import files
from jobsift.sources import sitemaps
from jobsift.sources.tables import read_table

# Fixed clock of the queue jobs, so reruns give equal snapshots.
NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
BATCH_SIZE = 1000


def _queue(spark, tables_dir):
    return read_table(spark, tables_dir, "job_queue")


def import_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sitemaps.dedupe_entries(
        sitemaps.read_sitemap_entries(read_table(spark, tables_dir, "sitemap_files")))


def sitemap_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import every URL of the sitemap files into the queue (next snapshot)."""
    new_queue = q.upsert_queue(_queue(spark, tables_dir), import_entries(spark, tables_dir), NOW)
    return files.snapshot(new_queue, "job_queue")


def sitemap_index_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child sitemaps named in index files, duplicates kept, not followed."""
    return sitemaps.read_sitemap_index(read_table(spark, tables_dir, "sitemap_files")).select(
        "file_id", "url", "source", "lastmod", "lastmod_raw")


def sitemap_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damage and unusable entries of every sitemap file, so that no file loses its URLs unnoticed."""
    return sitemaps.file_report(read_table(spark, tables_dir, "sitemap_files"))


def queue_prefilter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL-only keyword pre-filter of pending rows; reports counts per reason."""
    ruleset = load_rules(spark, tables_dir)
    return _store_counted("queue_prefilter",
                          q.prefilter(_queue(spark, tables_dir), ruleset, keep=("_reason",)),
                          {**{reason: F.col("_reason") == reason for reason in ruleset.reasons()},
                           "kept": F.col("status") == "pending"})


def queue_refilter(spark: SparkSession, tables_dir: str, statuses=("pending",)) -> DataFrame:
    """Re-apply the drop rules to pending rows using stored offer details."""
    queue = _queue(spark, tables_dir)
    offers = read_table(spark, tables_dir, "job_offers")
    judged = q.refilter(queue, offers, load_rules(spark, tables_dir), statuses, keep=("_reason",))
    dropped = F.col("_reason").isNotNull()
    return _store_counted("queue_refilter", judged, {
        "filtered": dropped, "kept": ~dropped & F.col("status").isin(list(statuses))})


def _store_counted(name: str, changed: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """Write the next queue snapshot and report how many of its rows meet each
    condition, counted while they are written."""
    seen = Observation(name)
    counted = changed.observe(seen, *[F.count(F.when(c, 1)).alias(k) for k, c in counts.items()])
    snap = files.snapshot(counted.select(*q.QUEUE), "job_queue")
    found = seen.get
    files.write_counts(snap.sparkSession, name, {k: found.get(k) or 0 for k in counts})
    return snap


def queue_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return stuck processing rows and error rows to pending."""
    queue = _queue(spark, tables_dir).withColumn("_was", F.col("status"))
    return _store_counted("queue_reset", q.reset(queue, keep=("_was",)), {
        was: F.col("_was") == was for was in ("processing", "error")})


def next_batch(spark: SparkSession, tables_dir: str, n: int = BATCH_SIZE) -> DataFrame:
    """Claim the oldest pending URLs; the queue snapshot marks them processing."""
    batch, new_queue = q.claim(_queue(spark, tables_dir), n, NOW)
    snap = files.snapshot(new_queue, "job_queue")
    return snap.join(batch.select("url"), "url", "left_semi")


def host_fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending URLs in an order that spreads a live fetcher's load over hosts."""
    return q.host_fetch_plan(_queue(spark, tables_dir))


def listing_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long offers stay listed on each feed, to know how soon one must apply."""
    return q.listing_lifetimes(read_table(spark, tables_dir, "job_queue", ["source", "added_at", "last_seen"]))


def sync_offers_with_sitemaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored offers the sitemaps dropped or report as changed; changed
    ones go back to the queue (next snapshot), damaged files are listed."""
    states = files.snapshot(q.sync_states(read_table(spark, tables_dir, "job_offers"),
                                          import_entries(spark, tables_dir)), "offer_states")
    files.snapshot(q.requeue(_queue(spark, tables_dir), states.where(F.col("state") == "changed")),
                   "job_queue")
    files.snapshot(sitemaps.damaged_files(read_table(spark, tables_dir, "sitemap_files")),
                   "reports/damaged_sitemaps")
    return states


def apply_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each URL's latest harvest outcome back into the queue."""
    new_queue = q.apply_outcomes(_queue(spark, tables_dir),
                                 read_table(spark, tables_dir, "harvest_attempts"))
    return files.snapshot(new_queue, "job_queue")


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.status_counts(_queue(spark, tables_dir), read_table(spark, tables_dir, "job_offers"))


def recent_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.recent_errors(_queue(spark, tables_dir), n=5)


def prefilter_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.prefilter_changes(_queue(spark, tables_dir), load_rules(spark, tables_dir))


def queue_source_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.source_funnel(_queue(spark, tables_dir))


# --- DuckDB statements ------------------------------------------------------

LISTING_LIFETIMES_SQL = """
WITH ages AS (
  SELECT source, greatest(floor((epoch_us(last_seen) - epoch_us(added_at)) / 86400000000), 0)::BIGINT AS day,
         epoch_us(max(last_seen) OVER (PARTITION BY source)) - epoch_us(last_seen) >= 86400000000 AS closed
  FROM job_queue),
closings AS (SELECT source, day, count(*) AS closed FROM ages WHERE closed GROUP BY ALL),
counted AS (
  SELECT source, day, (SELECT count(*) FROM ages a WHERE a.source = c.source AND a.day >= c.day) AS at_risk, closed
  FROM closings c)
SELECT source, day, at_risk, closed, product(1 - closed / at_risk) OVER (PARTITION BY source ORDER BY day) AS share_open
FROM counted"""

STATUS_COUNTS_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'processing') AS processing,
       count(*) FILTER (WHERE status = 'done') AS done,
       count(*) FILTER (WHERE status = 'filtered') AS filtered,
       count(*) FILTER (WHERE status = 'error') AS error,
       (SELECT count(*) FROM job_offers WHERE matching_score.score IS NOT NULL) AS scored
FROM job_queue"""

RECENT_ERRORS_SQL = """
SELECT url, error, error_at FROM job_queue WHERE status = 'error'
ORDER BY error_at DESC NULLS LAST, url LIMIT 5"""

QUEUE_SOURCE_FUNNEL_SQL = """
SELECT source, count(*) AS total,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'processing') AS processing,
       count(*) FILTER (WHERE status = 'done') AS done,
       count(*) FILTER (WHERE status = 'filtered') AS filtered,
       count(*) FILTER (WHERE status = 'error') AS error,
       count(*) FILTER (WHERE status = 'done') / count(*) AS done_share
FROM job_queue GROUP BY source"""

QUEUE_RESET_SQL = """
SELECT url, source,
       CASE WHEN status IN ('processing', 'error') THEN 'pending' ELSE status END AS status,
       added_at, last_seen, lastmod, lastmod_raw,
       CASE WHEN status = 'processing' THEN NULL ELSE processing_at END AS processing_at,
       done_at, filter_reason, filtered_at,
       CASE WHEN status = 'error' THEN NULL ELSE error END AS error,
       CASE WHEN status = 'error' THEN NULL ELSE error_at END AS error_at
FROM job_queue"""

NEXT_BATCH_SQL = """
SELECT url, source, 'processing' AS status, added_at, last_seen, lastmod, lastmod_raw,
       TIMESTAMPTZ '2027-01-01 00:00:00+00' AS processing_at, done_at, filter_reason,
       filtered_at, error, error_at
FROM job_queue WHERE status = 'pending'
ORDER BY added_at ASC NULLS LAST, url LIMIT 1000"""

HOST_FETCH_PLAN_SQL = """
WITH hosts AS (
  SELECT url, added_at, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host
  FROM job_queue WHERE status = 'pending'),
turns AS (
  SELECT *, count(*) OVER (PARTITION BY host) AS host_pending,
         row_number() OVER (PARTITION BY host ORDER BY added_at ASC NULLS LAST, url) AS host_turn
  FROM hosts)
SELECT url, host, host_pending, host_turn,
       row_number() OVER (ORDER BY host_turn, added_at ASC NULLS LAST, url) AS claim_order
FROM turns"""

APPLY_OUTCOMES_SQL = """
WITH a AS (
  SELECT url, arg_max(struct_pack(attempted_at, status, filter_reason, error),
                      struct_pack(attempted_at, attempt_id)) AS a
  FROM harvest_attempts WHERE url IS NOT NULL GROUP BY url)
SELECT q.url, q.source,
       CASE WHEN a.a IS NULL THEN q.status ELSE a.a.status END AS status,
       q.added_at, q.last_seen, q.lastmod, q.lastmod_raw,
       CASE WHEN a.a IS NULL THEN q.processing_at ELSE a.a.attempted_at END AS processing_at,
       CASE WHEN a.a.status = 'done' THEN a.a.attempted_at ELSE q.done_at END AS done_at,
       CASE WHEN a.a.status = 'filtered' THEN a.a.filter_reason ELSE q.filter_reason END AS filter_reason,
       CASE WHEN a.a.status = 'filtered' THEN a.a.attempted_at ELSE q.filtered_at END AS filtered_at,
       CASE WHEN a.a.status = 'error' THEN a.a.error ELSE q.error END AS error,
       CASE WHEN a.a.status = 'error' THEN a.a.attempted_at ELSE q.error_at END AS error_at
FROM job_queue q LEFT JOIN a ON q.url = a.url"""
