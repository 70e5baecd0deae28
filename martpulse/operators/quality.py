"""Delivery quality of the input streams: repeated deliveries and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martpulse.functions.time import epoch_ms_day, timestamp_day

LATE_MS = 600_000


def delivery_copies(rows: DataFrame, source: str, key: str, day: F.Column) -> DataFrame:
    """Per (source, day): rows, distinct messages, repeated rows and the most copies of one key."""
    per_key = rows.groupBy(day.alias("day"), F.col(key)).agg(F.count("*").alias("copies"))
    return (per_key.groupBy("day")
            .agg(F.sum("copies").alias("rows"), F.count("*").alias("messages"),
                 F.max("copies").alias("max_copies"))
            .select(F.lit(source).alias("source"), "day", "rows", "messages",
                    (F.col("rows") - F.col("messages")).alias("repeated"), "max_copies"))


def duplicate_deliveries(startup_logs: DataFrame, event_logs: DataFrame, order_info: DataFrame,
                         order_detail: DataFrame, user_info: DataFrame) -> DataFrame:
    """Repeated deliveries per input stream and day."""
    parts = [
        delivery_copies(startup_logs, "startup_logs", "log_id", epoch_ms_day("ts")),
        delivery_copies(event_logs, "event_logs", "log_id", epoch_ms_day("ts")),
        delivery_copies(order_info, "order_info", "id", timestamp_day("change_ts")),
        delivery_copies(order_detail, "order_detail", "id", timestamp_day("change_ts")),
        delivery_copies(user_info, "user_info", "seq", timestamp_day("change_ts")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lateness(logs: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Each distinct record's lateness: the largest ts of any record with a smaller
    log_id (the arrival order), minus its own ts, floored at 0.

    A running maximum over the whole arrival order would need one task. Instead
    log ids are cut into blocks of ``block`` consecutive ids: a window inside each
    block gives the running maximum there, and a running maximum over the block
    maxima (one row per block) carries it across blocks.
    """
    rows = (logs.select("log_id", "ts").distinct()
            .withColumn("block", F.floor(F.col("log_id") / F.lit(block))))
    inside = Window.partitionBy("block").orderBy("log_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("prev_in_block", F.max("ts").over(inside))
    block_max = rows.groupBy("block").agg(F.max("ts").alias("block_max"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("block", F.max("block_max").over(before).alias("prev_blocks"))
    prev = F.greatest(F.col("prev_in_block"), F.col("prev_blocks"))
    return (rows.join(carried, "block")
            .select("log_id", "ts",
                    F.greatest(F.coalesce(prev - F.col("ts"), F.lit(0)), F.lit(0)).alias("lateness_ms")))


def late_arrivals(logs: DataFrame, source: str, late_ms: int = LATE_MS) -> DataFrame:
    """Per day of ts: records, late records (lateness above ``late_ms``) and the largest lateness."""
    return (lateness(logs).groupBy(epoch_ms_day("ts").alias("day"))
            .agg(F.count("*").alias("records"),
                 F.count_if(F.col("lateness_ms") > late_ms).alias("late"),
                 F.max("lateness_ms").alias("max_lateness_ms"))
            .select(F.lit(source).alias("source"), "day", "records", "late", "max_lateness_ms"))


def late_log_arrivals(startup_logs: DataFrame, event_logs: DataFrame) -> DataFrame:
    return (late_arrivals(startup_logs, "startup_logs")
            .unionByName(late_arrivals(event_logs, "event_logs")))
