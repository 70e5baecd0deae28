"""Graph queries: rings of accounts sharing devices, and the ranking of app pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martpulse.operators import graph as ops
from martpulse.operators.events import page_moves
from martpulse.sources.tables import read_table


def account_device_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped into connected components through shared devices."""
    return ops.account_components(read_table(spark, data_dir, "startup_logs"),
                                  read_table(spark, data_dir, "event_logs"))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of the page-to-next-page navigation graph."""
    moves = page_moves(read_table(spark, data_dir, "event_logs"))
    edges = (moves.groupBy(F.col("pgid").alias("src"), F.col("npgid").alias("dst"))
             .agg(F.count("*").cast("double").alias("weight")))
    return ops.page_rank(edges).select("page", "rank", "position")
