"""Connected components of a large graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martpulse.session import work_root


def _stars(edges: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to its smallest one, then its smaller neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = (both.where(F.col("v") > F.col("u")).join(least, "u")
             .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.where(F.col("u") != F.col("v")).unionByName(
        least.select("u", F.col("m").alias("v"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links ``u``-``v``: the smallest node of its component.

    Each round ties nodes closer to their smallest known relative, so the rounds
    grow with the logarithm of the longest path. Rounds are checkpointed; the
    driver reads two numbers of each.
    """
    work_root(links.sparkSession)
    edges = (links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .where(F.col("u") != F.col("v")).distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, edges = state, _stars(edges).checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
