"""Spreading CPU-heavy rows over the cluster before a parse.

Parsing HTML or XML costs CPU, not I/O.  A table stored in few large row
groups, or a small stream batch, arrives in a handful of scan tasks and would
parse in those few tasks; a round-robin shuffle first moves the bytes (far
faster than they parse) so every core gets a share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def parse_width(spark: SparkSession) -> int:
    """Tasks for a parse: the shuffle width, at least two per core."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")),
               2 * spark.sparkContext.defaultParallelism)


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt round-robin over :func:`parse_width` partitions."""
    return df.repartition(parse_width(df.sparkSession))
