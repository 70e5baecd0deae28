"""Queries about the delivery quality of the input streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martpulse.operators import quality as ops
from martpulse.sources.tables import read_table


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated message deliveries per input stream and day."""
    names = ["startup_logs", "event_logs", "order_info", "order_detail", "user_info"]
    return ops.duplicate_deliveries(*[read_table(spark, data_dir, n) for n in names])


def late_log_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records arriving behind newer ones, per stream and day."""
    return ops.late_log_arrivals(read_table(spark, data_dir, "startup_logs"),
                                 read_table(spark, data_dir, "event_logs"))


# Reference SQL (DuckDB, one view per input table) stating what each query returns.

DUPLICATE_DELIVERIES_SQL = """
WITH k AS (
  SELECT 'startup_logs' AS source, CAST(epoch_ms(ts) AS DATE) AS day, CAST(log_id AS VARCHAR) AS k FROM startup_logs
  UNION ALL SELECT 'event_logs', CAST(epoch_ms(ts) AS DATE), CAST(log_id AS VARCHAR) FROM event_logs
  UNION ALL SELECT 'order_info', CAST(timezone('UTC', change_ts) AS DATE), id FROM order_info
  UNION ALL SELECT 'order_detail', CAST(timezone('UTC', change_ts) AS DATE), id FROM order_detail
  UNION ALL SELECT 'user_info', CAST(timezone('UTC', change_ts) AS DATE), CAST(seq AS VARCHAR) FROM user_info),
c AS (SELECT source, day, k, COUNT(*) AS n FROM k GROUP BY ALL)
SELECT source, day, SUM(n) AS rows, COUNT(*) AS messages, SUM(n) - COUNT(*) AS repeated, MAX(n) AS max_copies
FROM c GROUP BY source, day
"""

LATE_LOG_ARRIVALS_SQL = """
WITH r AS (SELECT DISTINCT 'startup_logs' AS source, log_id, ts FROM startup_logs
           UNION ALL SELECT DISTINCT 'event_logs', log_id, ts FROM event_logs),
p AS (SELECT source, ts, max(ts) OVER (PARTITION BY source ORDER BY log_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r),
l AS (SELECT source, ts, greatest(coalesce(prev - ts, 0), 0) AS lateness FROM p)
SELECT source, CAST(epoch_ms(ts) AS DATE) AS day, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE lateness > 600000) AS late, MAX(lateness) AS max_lateness_ms
FROM l GROUP BY 1, 2
"""
