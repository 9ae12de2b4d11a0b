"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.session import work_dir


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the component's smallest node.

    Every round links each node to the smallest node seen next to it, and those next to each
    other's smallest, until every node is linked to its root alone (stars); the number of rounds
    grows with the logarithm of the longest path.  Minima are aggregated before the shuffle and
    joins split hot keys, so a component with a third of all nodes is spread over tasks.  Rounds
    are cut by checkpoints in the session's shared folder.
    """
    work_dir(links.sparkSession)        # checkpoints need their folder
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    while True:
        # Each node's neighbours above it are linked to its smallest neighbour ...
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # ... and then its neighbours below it, and itself, to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = small.unionAll(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        if after.count() == links.count() and after.exceptAll(links).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                after.select("b", "b").distinct())
        links = after
