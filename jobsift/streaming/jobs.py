"""Structured Streaming versions of the incremental jobs.

* :func:`live_run_stats` keeps the per-run harvest statistics current while
  attempts are appended to the log.  Copies of an attempt (same
  ``attempt_id``) are dropped by streaming deduplication and the counters are
  a stateful ``groupBy(run_id)``; both states live in the RocksDB state store
  and are hash-partitioned by key, so they spread over the cluster and spill
  to local disk instead of executor memory.  Each micro-batch appends the
  runs whose numbers changed; the current value of a run is its row from the
  latest batch.
* :func:`import_sitemap_stream` imports sitemap files as they land.  Every
  micro-batch folds its entries into the import's accumulated entries (one
  row per URL) and writes the next queue snapshot from the queue the import
  started with, so the final queue equals one import of all files together,
  whatever the order and grouping of the files, and a file read twice
  changes nothing.
* :func:`harvest_page_stream` harvests fetched pages as they land: every
  fetch is harvested once, and offers and queue rows take the result of the
  latest fetch, so late pages never overwrite newer ones.  Batches commit
  only their outcomes; the tables are merged from them once per run.

Both streams commit every micro-batch in a
:class:`~jobsift.sinks.runlog.RunLog` after its files are written.  A
replayed micro-batch (the stream stopped after the files but before its own
checkpoint commit) is recognised by its batch id and skipped, so a restart
from the checkpoint resumes exactly where the committed state ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from jobsift import schemas
from jobsift.operators import attempts as a
from jobsift.operators import extract, harvest
from jobsift.operators import queue as q
from jobsift.operators import rules as r
from jobsift.sinks.runlog import RunLog
from jobsift.sources import sitemaps

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def table_stream_path(tables_dir: str, name: str) -> str:
    """Stream path of a stored table.

    The file source lists folders; a table stored as a single file is named
    by a glob pattern that matches exactly that file (or that folder).
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, table: str,
                max_files: int | None = None) -> DataFrame:
    """A streaming read of Parquet files of ``table``'s schema under ``path``."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names a provider."""
    if not spark.conf.get(STATE_PROVIDER_KEY, None):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


# ------------------------------------------------------------- run statistics

def live_run_stats(attempts_stream: DataFrame) -> DataFrame:
    """Streaming per-run statistics (the batch ``run_stats`` kept current)."""
    return a.run_stats_of(attempts_stream.dropDuplicates(["attempt_id"]))


def start_live_run_stats(attempts_stream: DataFrame, log: RunLog,
                         available_now: bool = True,
                         interval: str = "10 seconds") -> StreamingQuery:
    """Start :func:`live_run_stats`; every micro-batch appends the changed
    runs, tagged with its batch id, to ``log.folder/updates``.  With
    ``available_now`` the query stops once the files present are read;
    otherwise it refreshes every ``interval``."""
    use_rocksdb_state(attempts_stream.sparkSession)
    updates = f"{log.folder}/updates"

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(updates)

    writer = (live_run_stats(attempts_stream).writeStream.outputMode("update")
              .foreachBatch(append).option("checkpointLocation", f"{log.folder}/checkpoint"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()


def current_run_stats(spark: SparkSession, log: RunLog) -> DataFrame:
    """The latest numbers of every run seen so far (a replayed batch wrote
    the same rows again, so any copy of the latest batch is right)."""
    columns = [f.name for f in a.RUN_STATS_SCHEMA.fields]
    schema = T.StructType(a.RUN_STATS_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    try:
        updates = spark.read.schema(schema).parquet(f"{log.folder}/updates")
    except AnalysisException:  # no batch has written yet
        return spark.createDataFrame([], a.RUN_STATS_SCHEMA)
    latest = F.max_by(F.struct(*columns[1:]), "batch_id")
    return (updates.groupBy("run_id").agg(latest.alias("s"))
            .select("run_id", *[F.col(f"s.{c}").alias(c) for c in columns[1:]]))


# ----------------------------------------------------------- sitemap import

def import_sitemap_stream(files_stream: DataFrame, base_queue: DataFrame, log: RunLog,
                          now: dt.datetime) -> StreamingQuery:
    """Import landing sitemap files into the queue, one snapshot per batch.

    Step 0 of ``log`` holds the queue the import started with; step ``b + 1``
    holds the accumulated entries and the queue after micro-batch ``b``.
    """
    if log.last() is None:
        base_path, _ = log.write(base_queue, "base_queue", 0)
        log.commit(0, {"base_queue": base_path})

    def fold(batch: DataFrame, batch_id: int) -> None:
        step = batch_id + 1
        last = log.last()
        if step <= last.step:
            return  # committed before a restart
        base = log.read(log.records()[0].tables["base_queue"], schemas.QUEUE)
        new = sitemaps.entry_accumulator(sitemaps.read_sitemap_entries(batch))
        if "entries" in last.tables:
            new = log.read(last.tables["entries"]).unionByName(new)
        acc_path, acc = log.write(sitemaps.merge_accumulators(new), "entries", step)
        queue = q.upsert_queue(base, sitemaps.accumulated_entries(acc), now)
        q_path, _ = log.write(queue, "queue", step)
        log.commit(step, {"entries": acc_path, "queue": q_path})

    return (files_stream.writeStream.foreachBatch(fold)
            .option("checkpointLocation", f"{log.folder}/checkpoint")
            .trigger(availableNow=True).start())


def latest_queue(spark: SparkSession, log: RunLog) -> DataFrame:
    last = log.last()
    table = "queue" if "queue" in last.tables else "base_queue"
    return log.read(last.tables[table], schemas.QUEUE)


# ------------------------------------------------------------------ harvest

def harvest_fetches(pages: DataFrame, queue: DataFrame, ruleset: r.RuleSet,
                    run_id: str) -> DataFrame:
    """Harvest outcomes of every fetch in ``pages``, with the queue's lastmod.

    The attempt time is the fetch time and a fetch's attempt id hashes the
    run, URL, fetch time and HTML, so the same page always yields the same
    attempt.
    """
    # HTML moves once, to be parsed; only the fields found are joined to the queue.
    outcomes = harvest.harvest_outcomes(pages.select("url", "html", "fetched_at", "elapsed_s"), ruleset, run_id,
                                        F.col("fetched_at"), id_columns=("run_id", "url", "fetched_at", "html"))
    # The queue is filtered to the batch's URLs first (a semi-join whose
    # build side is the URL list), so a batch never shuffles the whole queue.
    lastmods = extract.rows_for_urls(queue.select("url", "lastmod", "lastmod_raw"), pages)
    return outcomes.drop("lastmod", "lastmod_raw").join(lastmods, "url", "left").select(*harvest.OUTCOME_COLUMNS)


def merge_outcomes(queue: DataFrame, offers: DataFrame,
                   outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Queue and offers after harvest outcomes: each queue row takes its
    latest attempt and each offer its latest stored extraction, only where
    newer than what the row holds.  The merge is order-independent, so
    outcomes gathered over many batches give the same tables as one batch."""
    queue_next = q.apply_outcomes(queue, harvest.attempts_of(outcomes), only_newer=True)
    offers_next = harvest.upsert_offers(offers, harvest.latest_extractions(outcomes), None,
                                        only_newer=True)
    return queue_next, offers_next


def harvest_page_stream(pages_stream: DataFrame, base_queue: DataFrame, ruleset: r.RuleSet,
                        log: RunLog, run_id: str = "stream") -> StreamingQuery:
    """Harvest pages as they land until none are left (``availableNow``).

    Micro-batch ``b`` writes only its outcomes and commits them as step
    ``b + 1``, so a batch costs its own pages, not a rewrite of the tables;
    :func:`harvest_stream_tables` merges the committed outcomes into the
    queue and offers.  ``base_queue`` is an immutable snapshot (a restart
    passes the same one).
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        step = batch_id + 1
        if step in log.committed_steps():
            return  # committed before a restart
        out_path, _ = log.write(harvest_fetches(batch, base_queue, ruleset, run_id),
                                "outcomes", step)
        log.commit(step, {"outcomes": out_path})

    return (pages_stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{log.folder}/checkpoint")
            .trigger(availableNow=True).start())


def harvest_stream_tables(log: RunLog, base_queue: DataFrame,
                          base_offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Queue and offers after every committed batch of the stream, written
    once per set of committed batches (kept in ``log.folder/tables``)."""
    tables = RunLog(log.spark, f"{log.folder}/tables")
    version = len(log.committed_steps())
    last = tables.last()
    if last is not None and last.step == version:
        return log.read_table(last, "queue"), log.read_table(last, "offers")
    outcomes = log.union_of("outcomes", None)
    if outcomes is None:
        return base_queue, base_offers
    queue_next, offers_next = merge_outcomes(base_queue, base_offers, outcomes)
    q_path, queue_next = tables.write(queue_next, "queue", version)
    o_path, offers_next = tables.write(offers_next, "offers", version)
    tables.commit(version, {"queue": q_path, "offers": o_path})
    return queue_next, offers_next


def stream_attempts(log: RunLog) -> DataFrame:
    """Every attempt the stream logged (from its committed batches)."""
    outcomes = log.union_of("outcomes", None)
    if outcomes is None:
        return log.spark.createDataFrame([], schemas.ATTEMPTS)
    return harvest.attempts_of(outcomes)
