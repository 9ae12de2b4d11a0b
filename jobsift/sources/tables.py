"""Readers for the stored tables (Parquet at rest, one folder or file per table)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from jobsift import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None,
               where: Column | str | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its fixed schema: all of it, or the ``columns`` of the
    rows that meet ``where``.  Spark pushes the condition into the scan and reads only the columns used."""
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns else df
