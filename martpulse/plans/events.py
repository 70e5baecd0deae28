"""Queries over the event log: event mix, funnels, items and page navigation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martpulse.operators import events as ops
from martpulse.operators import sessions
from martpulse.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_logs")


def event_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, devices and accounts per day and event kind."""
    return ops.event_mix_daily(_events(spark, data_dir))


def event_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily click / add-to-cart device funnel."""
    return ops.event_funnel_daily(_events(spark, data_dir))


def top_items_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most clicked items of each day."""
    return ops.top_items_daily(_events(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's items with at least 1% of the clicks, from a bounded summary."""
    return ops.approx_top_items(_events(spark, data_dir))


def page_views_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, devices and exits per page and day."""
    return ops.page_views_daily(_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-to-next-page moves, the navigation graph's edge list."""
    return ops.page_transitions(_events(spark, data_dir))


def device_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day: the evidence behind coupon-abuse rules."""
    return ops.device_activity_daily(_events(spark, data_dir))


def multi_device_coupon_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts claiming coupons from three or more devices on one day."""
    return ops.multi_device_coupon_accounts(_events(spark, data_dir))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's sessions with their length, accounts, landing page and exit page."""
    return sessions.device_sessions(read_table(spark, data_dir, "startup_logs"), read_table(spark, data_dir, "event_logs"))


# Reference SQL (DuckDB, one view per input table) stating what each query returns.

EVENT_MIX_DAILY_SQL = """
WITH e AS (SELECT DISTINCT log_id, ts, evid, mid, uid FROM event_logs)
SELECT CAST(epoch_ms(ts) AS DATE) AS day, evid, COUNT(*) AS events,
       COUNT(DISTINCT mid) AS devices, COUNT(DISTINCT uid) AS accounts
FROM e GROUP BY 1, 2
"""

EVENT_FUNNEL_DAILY_SQL = """
WITH d AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, mid,
                  bool_or(coalesce(evid = 'clickItem', false)) AS c,
                  bool_or(coalesce(evid = 'addCart', false)) AS a
           FROM event_logs WHERE mid IS NOT NULL GROUP BY 1, 2)
SELECT day, COUNT(*) AS active, COUNT(*) FILTER (WHERE c) AS clicked,
       COUNT(*) FILTER (WHERE a) AS carted, COUNT(*) FILTER (WHERE a AND c) AS clicked_and_carted
FROM d GROUP BY 1
"""

TOP_ITEMS_DAILY_SQL = """
WITH c AS (SELECT DISTINCT log_id, ts, itemid, mid FROM event_logs
           WHERE evid = 'clickItem' AND itemid IS NOT NULL),
     g AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, itemid, COUNT(*) AS clicks,
                  COUNT(DISTINCT mid) AS devices FROM c GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY clicks DESC,
                  TRY_CAST(itemid AS DECIMAL(38,0)) ASC NULLS LAST, itemid) AS rank FROM g)
SELECT day, rank, itemid, clicks, devices FROM r WHERE rank <= 10
"""

PAGE_VIEWS_DAILY_SQL = """
WITH e AS (SELECT DISTINCT log_id, ts, pgid, npgid, mid FROM event_logs WHERE pgid IS NOT NULL)
SELECT CAST(epoch_ms(ts) AS DATE) AS day, pgid, COUNT(*) AS views, COUNT(DISTINCT mid) AS devices,
       COUNT(*) FILTER (WHERE npgid IS NOT NULL AND npgid <> pgid) AS exits
FROM e GROUP BY 1, 2
"""

PAGE_TRANSITIONS_SQL = """
WITH e AS (SELECT DISTINCT log_id, pgid, npgid, mid FROM event_logs
           WHERE pgid IS NOT NULL AND npgid IS NOT NULL),
     g AS (SELECT pgid, npgid, COUNT(*) AS moves, COUNT(DISTINCT mid) AS devices FROM e GROUP BY 1, 2)
SELECT *, moves / SUM(moves) OVER (PARTITION BY pgid) AS share FROM g
"""

DEVICE_ACTIVITY_DAILY_SQL = """
WITH e AS (SELECT DISTINCT log_id, ts, mid, uid, evid, itemid FROM event_logs WHERE mid IS NOT NULL)
SELECT CAST(epoch_ms(ts) AS DATE) AS day, mid,
       coalesce(list_sort(list(DISTINCT uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL)), []::VARCHAR[]) AS coupon_uids,
       coalesce(list_sort(list(DISTINCT itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL)), []::VARCHAR[]) AS coupon_items,
       COUNT(*) AS events, bool_or(coalesce(evid = 'clickItem', false)) AS clicked
FROM e GROUP BY 1, 2
"""

MULTI_DEVICE_COUPON_ACCOUNTS_SQL = """
WITH e AS (SELECT DISTINCT log_id, ts, uid, mid FROM event_logs
           WHERE evid = 'coupon' AND uid IS NOT NULL AND mid IS NOT NULL),
     g AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, uid, COUNT(DISTINCT mid) AS devices,
                  COUNT(*) AS claims, list_sort(list(DISTINCT mid)) AS mids FROM e GROUP BY 1, 2)
SELECT * FROM g WHERE devices >= 3
"""

EVENTS_PER_MINUTE_SQL = """
WITH e AS (SELECT DISTINCT log_id, ts, evid, mid FROM event_logs)
SELECT make_timestamp((ts // 60000) * 60000 * 1000) AS minute, evid, COUNT(*) AS events,
       COUNT(DISTINCT mid) AS devices
FROM e GROUP BY 1, 2
"""

ROLLING_ACTIVE_DEVICES_SQL = """
WITH r AS (SELECT mid, uid, ts FROM startup_logs WHERE mid IS NOT NULL
           UNION ALL SELECT mid, uid, ts FROM event_logs WHERE mid IS NOT NULL),
x AS (SELECT r.*, (ts // 60000) * 60000 + 60000 * k AS end_ms FROM r, range(1, 6) t(k))
SELECT make_timestamp(end_ms * 1000) AS window_end, COUNT(DISTINCT mid) AS devices,
       COUNT(DISTINCT uid) AS accounts
FROM x GROUP BY 1
"""

DEVICE_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT log_id, mid, uid, ts, NULL AS pgid, NULL AS npgid, false AS event FROM startup_logs WHERE mid IS NOT NULL
           UNION ALL
           SELECT DISTINCT log_id, mid, uid, ts, pgid, npgid, true FROM event_logs WHERE mid IS NOT NULL),
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) > 1800000, true) AS begins FROM r),
s AS (SELECT *, SUM(begins::INT) OVER (PARTITION BY mid ORDER BY ts) AS session FROM g)
SELECT mid, MIN(ts) AS started_at, MAX(ts) AS ended_at, COUNT(*) FILTER (WHERE NOT event) AS starts,
       COUNT(*) FILTER (WHERE event) AS events, COUNT(DISTINCT uid) AS accounts,
       (list(pgid ORDER BY ts, log_id) FILTER (WHERE event))[1] AS landing_page,
       (list(npgid ORDER BY ts, log_id) FILTER (WHERE event))[-1] AS exit_page
FROM s GROUP BY mid, session
"""
