"""Device sessions: runs of activity without a pause of more than half an hour.

Rows are first combined per device and half-hour slot, inside which no pause can
be long enough. Only these slots are put in order per device, so a busy device
costs no more than its slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martpulse.operators.common import once

PAUSE_MS = 1_800_000


def device_sessions(startup_logs: DataFrame, event_logs: DataFrame) -> DataFrame:
    """One row per session: its span, starts, events, accounts, landing page and exit page."""
    slot = F.floor(F.col("ts") / PAUSE_MS).alias("slot")
    starts = once(startup_logs.where("mid is not null").select("log_id", "mid", "uid", "ts", slot), "log_id")
    events = once(event_logs.where("mid is not null").select("log_id", "mid", "uid", "ts", slot, "pgid", "npgid"), "log_id")
    rows = (events.withColumn("event", F.struct("ts", "log_id", "pgid", "npgid"))
            .unionByName(starts, allowMissingColumns=True))
    slots = rows.groupBy("mid", "slot").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("rows"),
        F.count("event").alias("events"), F.min("event").alias("landing"), F.max("event").alias("exit"))
    in_order = Window.partitionBy("mid").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > PAUSE_MS, F.lit(True))
    slots = (slots.withColumn("begin", F.when(begins, F.col("first")))
             .withColumn("started_at", F.last("begin", ignorenulls=True).over(in_order)))
    accounts = (rows.where("uid is not null").select("mid", "slot", "uid").distinct()
                .join(slots.select("mid", "slot", "started_at"), ["mid", "slot"])
                .groupBy("mid", "started_at").agg(F.count_distinct("uid").alias("accounts")))
    sessions = slots.groupBy("mid", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("rows").alias("rows"), F.sum("events").alias("events"),
        F.min("landing").alias("landing"), F.max("exit").alias("exit"))
    return (sessions.join(accounts, ["mid", "started_at"], "left")
            .select("mid", "started_at", "ended_at", (F.col("rows") - F.col("events")).alias("starts"), "events",
                    F.coalesce("accounts", F.lit(0)).alias("accounts"),
                    F.col("landing.pgid").alias("landing_page"), F.col("exit.npgid").alias("exit_page")))
