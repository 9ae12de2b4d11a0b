"""Commit records of resumable multi-step jobs.

A job that rewrites tables step by step (the queue drain, the streaming
imports and harvests) writes each step's snapshots to fresh folders and then
appends one small JSON record naming them.  The record is written last, so a
step is committed only once all of its tables are complete; a job that stops
half-way leaves unreferenced folders behind and, when restarted, resumes from
the last committed step.  Records are written through Spark's file commit
protocol, so a record interrupted mid-write is never read.

The log holds one record per step (a few hundred bytes), so reading it to the
driver is bounded by the number of steps, not by the data.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from jobsift import schemas
from jobsift.session import new_location

RECORD_SCHEMA = "step long, tables map<string, string>, params map<string, string>"


class RunLog:
    """Commit records under ``folder/commits``; each names the snapshot paths
    of one finished step."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "RunLog":
        """A log in a new folder under the session's work folder."""
        return cls(spark, new_location(spark, name))

    def records(self) -> list:
        try:
            rows = (self.spark.read.schema(RECORD_SCHEMA)
                    .json(f"{self.folder}/commits/*").collect())
        except AnalysisException:
            return []
        return sorted(rows, key=lambda r: r.step)

    def last(self):
        recs = self.records()
        return recs[-1] if recs else None

    def committed_steps(self) -> set[int]:
        return {r.step for r in self.records()}

    def path(self, table: str, step: int) -> str:
        """A never-written folder for ``table`` at ``step``."""
        return f"{self.folder}/{table}/step={step:08d}-{uuid.uuid4().hex[:12]}"

    def commit(self, step: int, tables: dict[str, str], params: dict | None = None) -> None:
        record = {"step": step, "tables": tables,
                  "params": {k: str(v) for k, v in (params or {}).items()}}
        (self.spark.createDataFrame([json.dumps(record)], "string").coalesce(1)
         .write.mode("errorifexists")
         .text(f"{self.folder}/commits/{step:08d}-{uuid.uuid4().hex[:12]}"))

    def write(self, df: DataFrame, table: str, step: int) -> tuple[str, DataFrame]:
        """Write ``df`` as ``table``'s snapshot for ``step``; return the path
        and the snapshot read back (which also cuts the plan's lineage)."""
        path = self.path(table, step)
        df.write.mode("errorifexists").parquet(path)
        return path, self.read(path, df.schema)

    def read(self, path: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def union_of(self, table: str, schema) -> DataFrame:
        """All committed parts of an appended ``table`` (such as attempts);
        with no part, an empty frame of ``schema`` (or None without one)."""
        parts = [rec.tables[table] for rec in self.records() if table in rec.tables]
        if not parts:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*parts)

    def read_table(self, record, table: str) -> DataFrame:
        """Read ``table`` as named by a commit record, with the stored schema
        when it is one of the package's tables."""
        return self.read(record.tables[table], schemas.TABLES.get(_STORED.get(table, table)))


# Names used in commit records for the stored tables they hold.
_STORED = {"queue": "job_queue", "offers": "job_offers", "attempts": "harvest_attempts"}
