"""Queries over the event log about coupon abuse: sliding activity and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martpulse.operators import alerts as ops
from martpulse.operators.orders import distinct_orders
from martpulse.operators.users import latest_users
from martpulse.session import computed
from martpulse.sources.tables import read_table


def sliding_device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and five-minute window (every five seconds): events, coupon accounts, clicks."""
    return ops.windows_in(computed(lambda logs: ops.activity_spans(ops.distinct_device_events(logs)),
                                   read_table(spark, data_dir, "event_logs")))


def coupon_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coupon-abuse alerts, one per device and minute, with their evidence."""
    return computed(ops.coupon_alerts, read_table(spark, data_dir, "event_logs"))


def _named(logs: DataFrame) -> DataFrame:
    """The accounts that each kept alert names: (mid, ts, uid)."""
    events = ops.distinct_device_events(logs)
    return ops.alert_accounts(ops.kept_alerts(events), events)


def coupon_alert_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerting minutes per device and hour of day, to see when coupon farms work."""
    return computed(lambda logs: ops.alerts_by_hour(ops.kept_alerts(ops.distinct_device_events(logs))),
                    read_table(spark, data_dir, "event_logs"))


def alert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts raised, devices alerted and accounts named, per day."""
    return computed(lambda logs: ops.alert_daily_summary(_named(logs)), read_table(spark, data_dir, "event_logs"))


def alerted_account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts named in alerts with their current level and gender."""
    profiles = latest_users(read_table(spark, data_dir, "user_info"))
    return computed(lambda logs: ops.alerted_account_profiles(_named(logs), profiles), read_table(spark, data_dir, "event_logs"))


def alerted_account_orders(spark: SparkSession, data_dir: str, shop_offset: str = "+08:00") -> DataFrame:
    """Orders placed by accounts after a coupon-abuse alert named them, for review before shipping."""
    orders = distinct_orders(read_table(spark, data_dir, "order_info"), "user_id")
    placed = F.when(F.col("create_ts").isNotNull(), F.concat("create_time", F.lit(shop_offset)).try_cast("timestamp"))
    orders = orders.select(F.col("id").alias("order_id"), "user_id", placed.alias("placed_at")).where("placed_at is not null")
    return computed(lambda logs: ops.alerted_account_orders(_named(logs), orders), read_table(spark, data_dir, "event_logs"))


# Reference SQL (DuckDB, one view per input table) stating what each query returns.

# Every distinct event in each of its 60 windows [end - 300 s, end), ends on 5 s boundaries.
WINDOWED_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT log_id, mid, uid, evid, itemid, ts FROM event_logs WHERE mid IS NOT NULL),
x AS (SELECT e.*, (ts // 5000) * 5000 + 5000 * k AS end_ms FROM e, range(1, 61) r(k))
"""

SLIDING_DEVICE_ACTIVITY_SQL = WINDOWED_EVENTS_SQL + """
SELECT mid, make_timestamp(end_ms * 1000) AS window_end, COUNT(*) AS events,
       COUNT(DISTINCT uid) FILTER (WHERE evid = 'coupon') AS coupon_accounts,
       bool_or(coalesce(evid = 'clickItem', false)) AS clicked
FROM x GROUP BY mid, end_ms
"""

# Kept alerts: alerting windows, then the latest per device and minute of the end.
KEPT_ALERTS_SQL = WINDOWED_EVENTS_SQL + """
, w AS (SELECT mid, end_ms,
               list_sort(list(DISTINCT uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL)) AS uids,
               list_sort(list(DISTINCT itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL)) AS item_ids,
               list(evid ORDER BY ts, log_id) FILTER (WHERE evid IS NOT NULL) AS events,
               bool_or(coalesce(evid = 'clickItem', false)) AS clicked
        FROM x GROUP BY 1, 2),
a AS (SELECT * FROM w WHERE len(uids) >= 3 AND NOT clicked),
k AS (SELECT *, row_number() OVER (PARTITION BY mid, end_ms // 60000 ORDER BY end_ms DESC) AS rn FROM a),
kept AS (SELECT mid, make_timestamp(end_ms * 1000) AS ts, uids, coalesce(item_ids, []::VARCHAR[]) AS item_ids,
                coalesce(events, []::VARCHAR[]) AS events FROM k WHERE rn = 1)
"""

COUPON_ALERTS_SQL = KEPT_ALERTS_SQL + """
SELECT * FROM kept
"""

ALERT_DAILY_SUMMARY_SQL = KEPT_ALERTS_SQL + """
, n AS (SELECT CAST(ts AS DATE) AS day, unnest(uids) AS uid FROM kept)
SELECT k.day, k.alerts, k.devices, a.accounts FROM
  (SELECT CAST(ts AS DATE) AS day, COUNT(*) AS alerts, COUNT(DISTINCT mid) AS devices FROM kept GROUP BY 1) k
  JOIN (SELECT day, COUNT(DISTINCT uid) AS accounts FROM n GROUP BY 1) a USING (day)
"""

ALERTED_ACCOUNT_PROFILES_SQL = KEPT_ALERTS_SQL + """
, n AS (SELECT mid, ts, unnest(uids) AS uid FROM kept),
u AS (SELECT id, user_level, gender FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM user_info) WHERE rn = 1)
SELECT n.uid, COUNT(*) AS alerts, COUNT(DISTINCT n.mid) AS devices, any_value(u.user_level) AS user_level,
       any_value(u.gender) AS gender
FROM n LEFT JOIN u ON u.id = n.uid GROUP BY n.uid
"""

ALERTED_ACCOUNT_ORDERS_SQL = KEPT_ALERTS_SQL + """
, n AS (SELECT mid, ts, unnest(uids) AS uid FROM kept),
o AS (SELECT DISTINCT id, user_id, TRY_CAST(create_time AS TIMESTAMP) - INTERVAL 8 HOUR AS placed_at FROM order_info
      WHERE regexp_full_match(create_time, '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d'))
SELECT o.id AS order_id, o.user_id, o.placed_at, COUNT(*) AS alerts, MAX(n.ts) AS last_alert,
       first(n.mid ORDER BY n.ts DESC, n.mid) AS last_mid
FROM o JOIN n ON n.uid = o.user_id AND n.ts <= o.placed_at GROUP BY 1, 2, 3
"""
