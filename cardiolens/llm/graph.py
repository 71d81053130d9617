"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) can reach: node, component.

    Every round hangs the neighbours of a node on the smallest of them, first
    the larger neighbours, then the smaller ones, until only stars are left. Chains
    shrink to stars in few rounds, and no node's neighbours are ever
    collected. Nulls and links to oneself are left out; nodes without links
    don't appear.
    """
    down = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _only_stars(down):
        both = down.union(down.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = saved(small.union(lowest).distinct(), "links")
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(down.select("b", "b").distinct())


def _only_stars(down: DataFrame) -> bool:
    """Whether every node hangs on one other node, which itself hangs on none."""
    roles = down.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(down.select("b", F.lit(0), F.lit(1)))
    return roles.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where("hangs + holds > 1").isEmpty()
