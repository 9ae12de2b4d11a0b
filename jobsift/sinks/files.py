"""Writers for reports, exports and table snapshots.

Snapshots are written to a fresh folder and read back, which both persists
the result and cuts the lineage of the plan that produced it (a later job
never re-runs the upstream joins, and a lost executor only re-reads files).
A path being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.session import new_location

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',              # a quote inside a field is doubled
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",        # quoted fields may hold line breaks
    "encoding": "UTF-8",
}


def output_path(spark: SparkSession, name: str) -> str:
    return new_location(spark, name)


def write_snapshot(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return it read back."""
    if partitions is not None:
        df = df.repartition(partitions)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def snapshot(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the next snapshot of table ``name`` in the work folder."""
    return write_snapshot(df, new_location(df.sparkSession, name))


def write_single_csv(df: DataFrame, path: str, schema: str | None = None) -> DataFrame:
    """Write ``df`` in its current order as one CSV file with a header.

    The sort that defines the order runs distributed; only the final file is
    written by a single task, since one file needs one writer.  Returns the
    file's data rows read back with ``schema``.
    """
    df.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    reader = df.sparkSession.read.options(**CSV_OPTIONS)
    reader = reader.schema(schema or df.schema)
    return reader.csv(path)


def write_single_text(df: DataFrame, path: str) -> None:
    """Write the single string column of ``df`` as lines of one text file."""
    df.coalesce(1).write.mode("errorifexists").text(path)


def write_counts(spark: SparkSession, name: str, counts: dict[str, int]) -> dict[str, int]:
    """Record the counts a step reports next to its snapshots and log them."""
    import logging

    spark.createDataFrame([counts]).coalesce(1).write.mode("errorifexists").json(
        new_location(spark, f"reports/{name}"))
    logging.getLogger("jobsift").info("%s: %s", name, counts)
    return counts
