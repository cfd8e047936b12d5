"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.sources.work import stage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked node (``node``) with the smallest node that it reaches (``component``).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour. Each step
    keeps the components and at most the number of links, and only takes
    minima per node, so a node with very many links needs no task that gathers
    them. Links to itself and null ends are ignored; nodes without links are
    not returned.
    """
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    pairs, mark = _settled(pairs)
    while mark[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(lowest, "u")
        smaller = moved.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        following, seen = _settled(smaller.unionByName(lowest.withColumnRenamed("m", "v")).distinct())
        pairs, mark, last = following, seen, mark
        if seen == last:
            break
    roots = pairs.select(F.col("v").alias("node")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def _settled(pairs: DataFrame) -> tuple[DataFrame, tuple]:
    """The links written down, with their number and a sum that changes when they do."""
    kept = stage(pairs, name="links")
    return kept, tuple(kept.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
