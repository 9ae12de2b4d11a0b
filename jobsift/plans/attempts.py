"""Harvest-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators import attempts as a
from jobsift.sources.tables import read_table


def run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per harvest run: attempts, outcomes, mean extraction score and time."""
    return a.run_stats(read_table(spark, tables_dir, "harvest_attempts"))


def failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive fetch failures per run and host; where a five-failure stop trips."""
    return a.failure_streaks(read_table(spark, tables_dir, "harvest_attempts"), threshold=5)


def host_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.host_failure_rates(read_table(spark, tables_dir, "harvest_attempts"), threshold=5)


def host_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: attempts, offers stored, kept and filtered, stored share and
    mean extraction score."""
    return a.host_yield(read_table(spark, tables_dir, "harvest_attempts"))


# --- DuckDB statements ------------------------------------------------------

_DEDUPED = "(SELECT DISTINCT * FROM harvest_attempts)"

RUN_STATS_SQL = f"""
SELECT run_id, count(*) AS processed,
       count(*) FILTER (WHERE outcome = 'success') AS success,
       count(*) FILTER (WHERE outcome = 'fail') AS fail,
       count(*) FILTER (WHERE outcome = 'error') AS error,
       avg(extraction_score) AS avg_extraction_score, avg(elapsed_s) AS avg_elapsed_s,
       min(attempted_at) AS first_at, max(attempted_at) AS last_at
FROM {_DEDUPED} GROUP BY run_id"""

FAILURE_STREAKS_SQL = f"""
WITH r AS (
  SELECT attempt_id, run_id, host, coalesce(error = 'http_fetch_failed', false) AS failed,
         row_number() OVER (PARTITION BY run_id, host ORDER BY attempted_at, attempt_id) AS rn
  FROM {_DEDUPED} WHERE url IS NOT NULL),
s AS (
  SELECT attempt_id, run_id, host, failed, rn,
         max(CASE WHEN NOT failed THEN rn END) OVER (PARTITION BY run_id, host ORDER BY rn
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_reset
  FROM r)
SELECT attempt_id, run_id, host,
       CAST(CASE WHEN failed THEN rn - coalesce(last_reset, 0) ELSE 0 END AS INTEGER) AS streak,
       CASE WHEN failed THEN rn - coalesce(last_reset, 0) ELSE 0 END >= 5 AS tripped
FROM s"""

HOST_FAILURE_RATES_SQL = f"""
WITH st AS ({FAILURE_STREAKS_SQL}),
m AS (SELECT host, max(streak) AS max_streak FROM st WHERE host IS NOT NULL GROUP BY host)
SELECT d.host, count(*) AS attempts,
       count(*) FILTER (WHERE error = 'http_fetch_failed') AS fetch_failures,
       count(*) FILTER (WHERE error = 'http_fetch_failed') / count(*) AS failure_share,
       count(*) FILTER (WHERE starts_with(error, 'low_extraction_score')) AS low_score,
       avg(elapsed_s) AS avg_elapsed_s, any_value(m.max_streak) AS max_streak
FROM {_DEDUPED} d LEFT JOIN m ON d.host = m.host
WHERE d.host IS NOT NULL GROUP BY d.host"""

HOST_YIELD_SQL = f"""
SELECT host, count(*) AS attempts,
       count(*) FILTER (WHERE outcome = 'success') AS stored,
       count(*) FILTER (WHERE status = 'done') AS done,
       count(*) FILTER (WHERE status = 'filtered') AS filtered,
       count(*) FILTER (WHERE outcome = 'success') / count(*) AS stored_share,
       avg(extraction_score) AS avg_extraction_score
FROM {_DEDUPED} WHERE host IS NOT NULL GROUP BY host"""
