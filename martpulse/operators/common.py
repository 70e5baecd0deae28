"""Small helpers shared by the operators: dedup of repeated deliveries, click flags, positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martpulse.session import work_root


def once(df: DataFrame, key: str | list[str], cluster_by: str | None = None) -> DataFrame:
    """Keep one row per message key; repeated deliveries are identical copies.

    Because copies agree on every column, a distinct over the projected columns
    (which must include ``key``) drops them; it runs as a hash aggregate with
    map-side partial aggregation. With ``cluster_by`` (a column the copies
    share) the rows are hash-partitioned on it first, so a following join or
    aggregate on that column reuses the partitioning instead of shuffling again.
    """
    keys = [key] if isinstance(key, str) else list(key)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"message key columns {missing} are not in the projection")
    if cluster_by:
        df = df.repartition(cluster_by)
    return df.distinct()


def clicked_flag(evid: str = "evid") -> F.Column:
    """True when an event is an item click; a NULL kind counts as not a click."""
    return F.coalesce(F.col(evid) == F.lit("clickItem"), F.lit(False))


def global_positions(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Number the rows 1..n in ``order`` without moving them all into one task.

    The frame is range-sorted; each sorted partition numbers its own rows, and
    the row counts of the partitions before it (one small row per partition)
    give its offset.
    """
    from pyspark.sql import Window

    work_root(df.sparkSession)
    # Sorted once: a second sort may cut the ranges elsewhere.
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = sorted_df.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = local.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_offset"))
