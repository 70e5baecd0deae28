"""Live dashboard counters as streams: events per minute and devices active in five minutes.

Every micro-batch stores its distinct rows in narrow form, by day, and counts anew
the windows it touched, from the stored rows of their minutes. The newest version of a
window is its count, so rows count in their own window however late they come,
and a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martpulse.session import new_run_dir
from martpulse.sources.sinks import latest_versions, read_versions, table_exists, write_version
from martpulse.sources.tables import read_stream
from martpulse.streaming.runner import JobPaths, batch_shuffles, run_to_end, start, state_partitions, within_reach


#: The longest window of a counter.
WINDOW_SECONDS = 300


def _minute() -> F.Column:
    return F.timestamp_seconds(F.floor(F.col("ts") / 60_000) * 60)


def minute_counts(rows: DataFrame) -> DataFrame:
    """Events and distinct devices per minute and event kind."""
    return (rows.select("log_id", "mid", "evid", "minute").distinct().groupBy("minute", "evid")
            .agg(F.count("*").alias("events"), F.count_distinct("mid").alias("devices")))


def rolling_counts(rows: DataFrame) -> DataFrame:
    """Distinct devices and accounts per five minutes, for every full minute as an end."""
    return (rows.select("mid", "uid", "minute").distinct()
            .select("mid", "uid", F.explode(_window_ends()).alias("window_end"))
            .groupBy("window_end").agg(F.count_distinct("mid").alias("devices"),
                                       F.count_distinct("uid").alias("accounts")))


def _window_ends() -> F.Column:
    return F.transform(F.sequence(F.lit(1), F.lit(5)), lambda i: F.timestamp_seconds(
        F.unix_seconds(F.col("minute")) + i * 60))


def _window_minutes() -> F.Column:
    return F.transform(F.sequence(F.lit(1), F.lit(5)), lambda i: F.timestamp_seconds(
        F.unix_seconds(F.col("window_end")) - i * 60))


def _start_counter(spark: SparkSession, rows: DataFrame, paths: JobPaths, trigger: str | None,
                   count: Callable[[DataFrame], DataFrame], window: str, touched: F.Column, minutes: F.Column):
    """Start a counter of ``rows``, which have a ``minute``.

    ``touched`` lists the windows a row counts in, ``minutes`` those that a window
    holds; only stored rows of these minutes are read again.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        with batch_shuffles(spark, batch):
            store(batch, batch_id)

    def store(batch: DataFrame, batch_id: int) -> None:
        new = (batch.distinct().withColumn("at", F.unix_seconds("minute"))
               .withColumn("day", F.expr("at div 86400")).persist())
        try:
            near = within_reach(new, "at", WINDOW_SECONDS)
            if near is not None:
                write_version(new, f"{paths.table}/rows", batch_id, partition_by=["day"])
                windows = new.select(F.explode(touched).alias(window)).distinct()
                held = windows.select(F.explode(minutes).alias("minute")).distinct()
                known = read_versions(spark, f"{paths.table}/rows").where(near).join(held, "minute", "left_semi")
                write_version(count(known).join(windows, window, "left_semi"), f"{paths.table}/counts", batch_id)
        finally:
            new.unpersist()

    return start(rows.writeStream.foreachBatch(upsert), paths.checkpoint, trigger)


def start_events_per_minute(spark: SparkSession, events: DataFrame, paths: JobPaths, trigger: str | None = None):
    rows = events.select("log_id", "mid", "evid", _minute().alias("minute"))
    return _start_counter(spark, rows, paths, trigger, minute_counts, "minute", F.array("minute"), F.array("minute"))


def start_rolling_active_devices(spark: SparkSession, starts: DataFrame, events: DataFrame, paths: JobPaths,
                                 trigger: str | None = None):
    pick = ["mid", "uid", _minute().alias("minute")]
    rows = starts.select(*pick).unionByName(events.select(*pick)).where(F.col("mid").isNotNull())
    return _start_counter(spark, rows, paths, trigger, rolling_counts, "window_end", _window_ends(), _window_minutes())


def read_minute_counts(spark: SparkSession, table: str) -> DataFrame:
    """Events and distinct devices per minute and event kind."""
    if not table_exists(spark, f"{table}/counts"):
        return spark.createDataFrame([], "minute timestamp, evid string, events bigint, devices bigint")
    newest = latest_versions(read_versions(spark, f"{table}/counts"), ["minute", "evid"])
    return newest.select("minute", "evid", "events", "devices")


def read_rolling_devices(spark: SparkSession, table: str) -> DataFrame:
    """Distinct devices and accounts per window end."""
    if not table_exists(spark, f"{table}/counts"):
        return spark.createDataFrame([], "window_end timestamp, devices bigint, accounts bigint")
    newest = latest_versions(read_versions(spark, f"{table}/counts"), ["window_end"])
    return newest.select("window_end", "devices", "accounts")


def events_per_minute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-minute counter over the event stream and return its table."""
    paths = JobPaths(new_run_dir(spark, "events_per_minute"))
    with state_partitions(spark):
        run_to_end(start_events_per_minute(spark, read_stream(spark, data_dir, "event_logs"), paths))
    return read_minute_counts(spark, paths.table)


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rolling five-minute device counter over both log streams."""
    paths = JobPaths(new_run_dir(spark, "rolling_active_devices"))
    with state_partitions(spark):
        run_to_end(start_rolling_active_devices(
            spark, read_stream(spark, data_dir, "startup_logs"), read_stream(spark, data_dir, "event_logs"), paths))
    return read_rolling_devices(spark, paths.table)
