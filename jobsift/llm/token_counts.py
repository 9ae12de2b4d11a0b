"""Token totals by source, language and tokenizer version, kept up to date by differences.

A batch of changes says what each document counted before and counts now: an insert
has no count before, a delete none after, and a revision has both.  Their signed
differences are summed and added to the last totals, so a commit costs as much as its
batch and never reads older documents.  Batches are numbered; one that is committed
again, after a failure or by mistake, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.sinks.runlog import RunLog

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def differences(changes: DataFrame) -> DataFrame:
    """Signed totals of a batch: what its documents count now, less what they counted before.

    ``changes`` has the keys (source, lang, tokenizer) with ``tokens``, and ``old_tokens`` for the
    count that they replace.  A document that moves to another source or language is a delete there
    and an insert here.  Null sources and languages are groups of their own.
    """
    return changes.groupBy(*KEYS).agg(
        (F.count("tokens") - F.count("old_tokens")).alias("documents"),
        F.coalesce(F.sum(F.coalesce("tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))),
                   F.lit(0)).cast("long").alias("tokens"))


def changes(added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """A batch of changes from counted documents (keys and ``tokens``): those that came and those that went.
    The new version of a document is among the first and its old one among the second."""
    none = F.lit(None).cast("int")
    came = added.select(*KEYS, "tokens", none.alias("old_tokens"))
    return came if removed is None else came.unionByName(
        removed.select(*KEYS, none.alias("tokens"), F.col("tokens").alias("old_tokens")))


class TokenTotals:
    """Totals in a shared folder, written anew by every committed batch."""

    def __init__(self, log: RunLog):
        self.log = log

    @classmethod
    def fresh(cls, spark: SparkSession) -> "TokenTotals":
        return cls(RunLog.fresh(spark, "token_totals"))

    def commit(self, batch: int, changes: DataFrame) -> bool:
        """Add a batch of changes; False if that batch is in the totals already."""
        records = self.log.records()
        if any(str(batch) == r.params["batch"] for r in records):
            return False
        totals = self.read().unionByName(differences(changes)).groupBy(*KEYS).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        step = records[-1].step + 1 if records else 0
        path, _ = self.log.write(totals.where("documents <> 0 or tokens <> 0"), "totals", step)
        self.log.commit(step, {"totals": path}, {"batch": batch})
        return True

    def read(self) -> DataFrame:
        """The totals after the last committed batch (source, lang, tokenizer, documents, tokens)."""
        last = self.log.last()
        spark = self.log.spark
        return self.log.read(last.tables["totals"], TOTALS) if last else spark.createDataFrame([], TOTALS)
