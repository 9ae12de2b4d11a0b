"""Harvest-log analytics: per-run statistics, fetch-failure streaks and
per-host failure rates.

The log is append-only and can hold copies of a row (same ``attempt_id``).
Deduplication is a hash-aggregated ``distinct`` over the columns each report
reads, so the copies collapse inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.operators.ranking import global_rank

FETCH_FAILED = "http_fetch_failed"
LOW_SCORE_PREFIX = "low_extraction_score"


def dedupe(attempts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``attempt_id``.

    Copies of an attempt are identical rows, so a ``distinct`` over the
    columns a report needs (``attempt_id`` among them) removes them exactly.
    It plans as a hash aggregate keyed by those columns: copies collapse
    inside each scan task before the shuffle, with no sort of the log.
    """
    cols = list(columns or attempts.columns)
    if "attempt_id" not in cols:
        cols.insert(0, "attempt_id")
    return attempts.select(*cols).distinct()


RUN_STATS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("processed", T.LongType()),
    T.StructField("success", T.LongType()), T.StructField("fail", T.LongType()),
    T.StructField("error", T.LongType()),
    T.StructField("avg_extraction_score", T.DoubleType()),
    T.StructField("avg_elapsed_s", T.DoubleType()),
    T.StructField("first_at", T.TimestampType()), T.StructField("last_at", T.TimestampType())])


def run_stats(attempts: DataFrame) -> DataFrame:
    """Attempts, outcomes, mean extraction score and time, first and last
    attempt per run (a null run id is its own group); copies count once."""
    return run_stats_of(dedupe(attempts, ["run_id", "outcome", "extraction_score",
                                          "elapsed_s", "attempted_at"]))


def run_stats_of(attempts: DataFrame) -> DataFrame:
    """:func:`run_stats` of attempts that hold no copies (batch or stream)."""
    return attempts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("outcome") == "success").alias("success"),
        F.count_if(F.col("outcome") == "fail").alias("fail"),
        F.count_if(F.col("outcome") == "error").alias("error"),
        F.avg("extraction_score").alias("avg_extraction_score"),
        F.avg("elapsed_s").alias("avg_elapsed_s"),
        F.min("attempted_at").alias("first_at"),
        F.max("attempted_at").alias("last_at"))


# Attempts of one (run, host) are cut into chunks of at most this many rows, so
# a host that holds a large share of a run never lands in a single task.
STREAK_CHUNK_ROWS = 100_000


def failure_streaks(attempts: DataFrame, threshold: int = 5,
                    chunk_rows: int = STREAK_CHUNK_ROWS) -> DataFrame:
    """Consecutive fetch failures per (run, host), in attempt order
    ``(attempted_at, attempt_id)``.

    A failure is an ``http_fetch_failed`` error; any other attempt fetched a
    page and resets the count; attempts without a url are left out.  All
    attempts are numbered by a distributed rank in which each (run, host) is
    one stretch, and streaks are carried over from chunk to chunk.
    """
    failed = F.coalesce(F.col("error") == FETCH_FAILED, F.lit(False))
    rows = (dedupe(attempts, ["run_id", "url", "host", "attempted_at", "error"])
            .where(F.col("url").isNotNull())
            .select("attempt_id", "run_id", "host", "attempted_at", failed.alias("_failed")))
    rows = global_rank(rows, [F.col(c).asc() for c in
                              ("run_id", "host", "attempted_at", "attempt_id")], "_at")
    rows = rows.withColumn("_group", F.to_json(F.struct("run_id", "host")))     # nulls kept apart
    return (_with_streak(rows, chunk_rows).select("attempt_id", "run_id", "host", "streak")
            .withColumn("tripped", F.col("streak") >= threshold))


def _running(rows: DataFrame, value: Column, total, name: str, chunk_rows: int) -> DataFrame:
    """Add ``total`` (``F.max`` or ``F.sum``) of ``value`` over each row's ``_group`` up to its place
    ``_at``, in two columns: ``{name}_in`` within its chunk and ``{name}_before`` for earlier chunks."""
    chunk = F.floor(F.col("_at") / F.lit(chunk_rows))
    rows = rows.withColumn("_chunk", chunk).withColumn("_value", value)
    in_chunk = (Window.partitionBy("_group", "_chunk").orderBy("_at")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = Window.partitionBy("_group").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("_group", "_chunk").agg(total("_value").alias("_part")).select(
        "_group", "_chunk", total("_part").over(before).alias(f"{name}_before"))
    return (rows.withColumn(f"{name}_in", total("_value").over(in_chunk))
            .join(chunks, ["_group", "_chunk"]).drop("_value", "_chunk"))


def _with_streak(rows: DataFrame, chunk_rows: int) -> DataFrame:
    """Add ``streak``, the failures in a row up to and with each row, 0 where none ``_failed``.

    ``_at`` numbers the rows so that each ``_group`` is one stretch.  A streak is a row's number minus
    that of the latest row that did not fail, or of the one before its group."""
    first = rows.groupBy("_group").agg((F.min("_at") - 1).alias("_start"))
    rows = _running(rows, F.when(~F.col("_failed"), F.col("_at")), F.max, "_reset", chunk_rows)
    reset = F.coalesce("_reset_in", "_reset_before", "_start")
    return rows.join(first, "_group").withColumn(
        "streak", F.when(F.col("_failed"), F.col("_at") - reset).otherwise(0).cast("int"))


def host_runs(fetches: DataFrame, order: list[Column], threshold: int = 5,
              chunk_rows: int = STREAK_CHUNK_ROWS) -> DataFrame:
    """In which run each URL is tried if runs give up on a host after ``threshold`` failed fetches in a row.

    ``fetches`` has ``url, host, fetched``; every run takes a host's URLs in ``order`` (a total one)
    and leaves those after the stop to the next, which counts from 0.  So a host's run number is one
    more than the stops before, and runs need not be played through.  Adds ``run`` (from 1) and
    ``failures``, those in a row in that run, this URL included."""
    rows = global_rank(fetches, [F.col("host").asc(), *order], "_at").withColumns(
        {"_group": F.coalesce("host", F.lit("")), "_failed": ~F.col("fetched")})
    rows = _with_streak(rows, chunk_rows)
    stop = F.when(F.col("_failed") & (F.col("streak") % threshold == 0), 1).otherwise(0)
    rows = _running(rows, stop, F.sum, "_stops", chunk_rows)
    stops = F.col("_stops_in") + F.coalesce("_stops_before", F.lit(0)) - stop
    failures = F.when(F.col("_failed"), (F.col("streak") - 1) % threshold + 1).otherwise(0)
    return rows.select(*fetches.columns, (stops + 1).alias("run"), failures.cast("int").alias("failures"))


def host_failure_rates(attempts: DataFrame, threshold: int = 5) -> DataFrame:
    rows = dedupe(attempts, ["host", "error", "elapsed_s"]).where(F.col("host").isNotNull())
    stats = rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("error") == FETCH_FAILED).alias("fetch_failures"),
        F.count_if(F.col("error").startswith(LOW_SCORE_PREFIX)).alias("low_score"),
        F.avg("elapsed_s").alias("avg_elapsed_s"))
    streaks = (failure_streaks(attempts, threshold).where(F.col("host").isNotNull())
               .groupBy("host").agg(F.max("streak").alias("max_streak")))
    return (stats.join(streaks, "host", "left")
                 .select("host", "attempts", "fetch_failures",
                         (F.col("fetch_failures") / F.col("attempts")).alias("failure_share"),
                         "low_score", "avg_elapsed_s", "max_streak"))


def host_yield(attempts: DataFrame) -> DataFrame:
    """Per host, what harvesting it yields: attempts, offers stored (outcome
    ``success``), of those kept (``done``) and dropped by the rules
    (``filtered``), the stored share and the mean extraction score over
    attempts that have one.  Copies count once; attempts without a host are
    left out.  A hash aggregate keyed by host, partially aggregated per task,
    so a host holding most attempts is pre-counted before the shuffle.
    """
    rows = dedupe(attempts, ["host", "outcome", "status", "extraction_score"]).where(
        F.col("host").isNotNull())
    stats = rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == "success").alias("stored"),
        F.count_if(F.col("status") == "done").alias("done"),
        F.count_if(F.col("status") == "filtered").alias("filtered"),
        F.avg("extraction_score").alias("avg_extraction_score"))
    return stats.select("host", "attempts", "stored", "done", "filtered",
                        (F.col("stored") / F.col("attempts")).alias("stored_share"),
                        "avg_extraction_score")
