"""Per-batch counts of the daily-active-device and coupon-alert jobs.

The jobs write one row per micro-batch themselves: rows read, rows left after
repeated deliveries are dropped within the batch, and rows stored (device-days
for the first job, alerts for the second).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martpulse.session import new_run_dir
from martpulse.sources.sinks import read_versions, table_exists
from martpulse.sources.tables import read_stream
from martpulse.streaming.coupon_alert_job import start_coupon_alert_job
from martpulse.streaming.dau_job import start_dau_job
from martpulse.streaming.runner import METRICS_SCHEMA, JobPaths, run_to_end, state_partitions


def job_metrics(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """All batches of a job, or none if it had none."""
    if not table_exists(spark, paths.metrics):
        return spark.createDataFrame([], METRICS_SCHEMA)
    return read_versions(spark, paths.metrics).select("job", "batch", "rows_read", "rows_after_dedup", "rows_stored")


def batch_metrics(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Run both jobs over their streams and report rows read, deduplicated and stored per batch."""
    root = new_run_dir(spark, "batch_metrics")
    dau, alerts = JobPaths(f"{root}/dau"), JobPaths(f"{root}/alerts")
    with state_partitions(spark):
        run_to_end(start_dau_job(spark, read_stream(spark, data_dir, "startup_logs", files_per_batch), dau))
        run_to_end(start_coupon_alert_job(
            spark, read_stream(spark, data_dir, "event_logs", files_per_batch), alerts))
    return job_metrics(spark, dau).unionByName(job_metrics(spark, alerts))
