"""Queries over the startup and event logs about active devices and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martpulse.operators import activity as ops
from martpulse.session import computed
from martpulse.sources.tables import read_table


def _starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "startup_logs")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_logs")


def dau_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active devices and starts for every day of the startup log."""
    return ops.dau_daily(_starts(spark, data_dir))


def dau_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active devices per day and hour of their first start."""
    return ops.dau_hourly(_starts(spark, data_dir))


def new_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices first seen on each day, next to the day's active devices."""
    return ops.new_devices_daily(_starts(spark, data_dir))


def dau_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices by province, OS and version of their first start of the day."""
    return ops.dau_by_dimension(_starts(spark, data_dir))


def daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and devices active each day across starts and events."""
    return ops.daily_active_accounts(_starts(spark, data_dir), _events(spark, data_dir))


def new_device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-1 and day-7 return of each day's new devices."""
    return ops.new_device_retention(_starts(spark, data_dir))


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's active devices on each app version."""
    return ops.version_adoption(_starts(spark, data_dir))


def channel_new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """New devices per day by the store channel of their first start."""
    return ops.channel_new_devices(_starts(spark, data_dir))


def shared_device_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices used by three or more accounts on one day."""
    return ops.shared_device_accounts(_starts(spark, data_dir), _events(spark, data_dir))


def approx_daily_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct active devices per day."""
    return ops.approx_daily_devices(_starts(spark, data_dir), _events(spark, data_dir))


def device_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per device over both logs."""
    return computed(ops.device_profile, _starts(spark, data_dir), _events(spark, data_dir))


# Reference SQL (DuckDB, one view per input table) stating what each query returns.

DAU_DAILY_SQL = """
WITH s AS (SELECT DISTINCT log_id, mid, ts FROM startup_logs)
SELECT CAST(epoch_ms(ts) AS DATE) AS day, COUNT(DISTINCT mid) AS devices, COUNT(*) AS starts
FROM s GROUP BY 1 HAVING COUNT(DISTINCT mid) > 0
"""

DAU_HOURLY_SQL = """
WITH f AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, mid, MIN(ts) AS t
           FROM startup_logs WHERE mid IS NOT NULL GROUP BY 1, 2)
SELECT day, strftime(epoch_ms(t), '%H') AS hour, COUNT(*) AS devices FROM f GROUP BY 1, 2
"""

NEW_DEVICES_DAILY_SQL = """
WITH p AS (SELECT DISTINCT mid, CAST(epoch_ms(ts) AS DATE) AS day
           FROM startup_logs WHERE mid IS NOT NULL),
     f AS (SELECT mid, MIN(day) AS first_day FROM p GROUP BY mid)
SELECT p.day, COUNT(*) FILTER (WHERE p.day = f.first_day) AS new_devices,
       COUNT(*) AS active_devices
FROM p JOIN f USING (mid) GROUP BY p.day
"""

DAU_BY_DIMENSION_SQL = r"""
WITH r AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, mid, ts, log_id,
                  lower(regexp_replace(area, '^\s+|\s+$', '', 'g')) AS area, os, vs
           FROM startup_logs WHERE mid IS NOT NULL),
     k AS (SELECT *, row_number() OVER (PARTITION BY day, mid ORDER BY ts, log_id) AS rn FROM r)
SELECT day, CASE WHEN area IS NULL OR area = '' THEN 'unknown' ELSE area END AS area,
       os, vs, COUNT(*) AS devices
FROM k WHERE rn = 1 GROUP BY ALL
"""

DAILY_ACTIVE_ACCOUNTS_SQL = """
WITH r AS (SELECT DISTINCT 's' AS src, log_id, mid, uid, ts FROM startup_logs
           UNION ALL
           SELECT DISTINCT 'e' AS src, log_id, mid, uid, ts FROM event_logs)
SELECT CAST(epoch_ms(ts) AS DATE) AS day, COUNT(DISTINCT uid) AS accounts,
       COUNT(DISTINCT mid) AS devices, COUNT(*) FILTER (WHERE uid IS NULL) AS anonymous_rows
FROM r GROUP BY 1
"""

NEW_DEVICE_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT mid, CAST(epoch_ms(ts) AS DATE) AS day
           FROM startup_logs WHERE mid IS NOT NULL),
     f AS (SELECT mid, MIN(day) AS c FROM p GROUP BY mid)
SELECT f.c AS cohort_day,
       COUNT(*) FILTER (WHERE p.day = f.c) AS new_devices,
       COUNT(*) FILTER (WHERE p.day = f.c + 1) AS day1,
       COUNT(*) FILTER (WHERE p.day = f.c + 7) AS day7
FROM p JOIN f USING (mid) GROUP BY 1
"""

VERSION_ADOPTION_SQL = """
WITH r AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, mid, ts, log_id, vs
           FROM startup_logs WHERE mid IS NOT NULL),
     k AS (SELECT day, vs, row_number() OVER (PARTITION BY day, mid ORDER BY ts DESC, log_id DESC) AS rn
           FROM r),
     g AS (SELECT day, vs, COUNT(*) AS devices FROM k WHERE rn = 1 GROUP BY 1, 2)
SELECT day, vs, devices, devices / SUM(devices) OVER (PARTITION BY day) AS share FROM g
"""

CHANNEL_NEW_DEVICES_SQL = """
WITH k AS (SELECT mid, ts, ch, row_number() OVER (PARTITION BY mid ORDER BY ts, log_id) AS rn
           FROM startup_logs WHERE mid IS NOT NULL)
SELECT CAST(epoch_ms(ts) AS DATE) AS day, ch, COUNT(*) AS new_devices
FROM k WHERE rn = 1 GROUP BY 1, 2
"""

SHARED_DEVICE_ACCOUNTS_SQL = """
WITH r AS (SELECT DISTINCT 's' AS src, log_id, mid, uid, ts FROM startup_logs WHERE mid IS NOT NULL
           UNION ALL
           SELECT DISTINCT 'e' AS src, log_id, mid, uid, ts FROM event_logs WHERE mid IS NOT NULL),
     g AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, mid, COUNT(DISTINCT uid) AS accounts,
                  list_sort(list(DISTINCT uid) FILTER (WHERE uid IS NOT NULL)) AS uids,
                  COUNT(*) AS rows
           FROM r GROUP BY 1, 2)
SELECT day, mid, accounts, uids, rows FROM g WHERE accounts >= 3
"""

DEVICE_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT 's' AS src, log_id, mid, uid, ts FROM startup_logs WHERE mid IS NOT NULL
           UNION ALL
           SELECT DISTINCT 'e' AS src, log_id, mid, uid, ts FROM event_logs WHERE mid IS NOT NULL),
     lv AS (SELECT mid, vs AS last_vs FROM (
              SELECT mid, vs, row_number() OVER (PARTITION BY mid ORDER BY ts DESC, log_id DESC) AS rn
              FROM startup_logs WHERE mid IS NOT NULL) WHERE rn = 1),
     g AS (SELECT mid, MIN(ts) AS first_seen, MAX(ts) AS last_seen,
                  COUNT(DISTINCT CAST(epoch_ms(ts) AS DATE)) AS active_days,
                  COUNT(*) FILTER (WHERE src = 's') AS starts,
                  COUNT(*) FILTER (WHERE src = 'e') AS events,
                  COUNT(DISTINCT uid) AS accounts
           FROM r GROUP BY mid)
SELECT g.*, lv.last_vs FROM g LEFT JOIN lv USING (mid)
"""

DAU_TABLE_SQL = """
WITH r AS (SELECT DISTINCT * FROM startup_logs WHERE mid IS NOT NULL),
k AS (SELECT *, CAST(epoch_ms(ts) AS DATE) AS log_date,
             row_number() OVER (PARTITION BY CAST(epoch_ms(ts) AS DATE), mid ORDER BY ts, log_id) AS rn FROM r)
SELECT log_date, mid, strftime(epoch_ms(ts), '%H') AS log_hour, ts, log_id, uid, appid, area, os, ch, vs
FROM k WHERE rn = 1
"""
