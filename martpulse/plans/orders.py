"""Queries over the order stream: revenue by day, hour and group, buyers, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martpulse.operators import orders as ops
from martpulse.sources.tables import read_table


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_info")


def gmv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and amount for every order day."""
    return ops.gmv_daily(_orders(spark, data_dir))


def gmv_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and amount per order day and hour."""
    return ops.gmv_hourly(_orders(spark, data_dir))


def sales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count, amount and share per day and province."""
    return ops.sales_by_province(_orders(spark, data_dir))


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amount per day by order status."""
    return ops.order_status_mix(_orders(spark, data_dir))


def payment_way_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amount per day by payment way."""
    return ops.payment_way_mix(_orders(spark, data_dir))


def average_order_value_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, smallest and largest order amount per day."""
    return ops.average_order_value_daily(_orders(spark, data_dir))


def new_buyers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per day and first-time buyers."""
    return ops.new_buyers_daily(_orders(spark, data_dir))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers with two or more orders."""
    return ops.repeat_buyers(_orders(spark, data_dir))


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts per day."""
    return ops.approx_amount_quantiles(_orders(spark, data_dir))


def mask_phone_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's phone with only the first four characters visible."""
    return ops.mask_phone_tail_table(_orders(spark, data_dir))


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders failing validation, one row per broken rule."""
    return ops.order_rejects(_orders(spark, data_dir))


# Reference SQL (DuckDB, one view per input table) stating what each query returns.

# Distinct orders with their wall-clock creation time and decimal amount.
PARSED_ORDERS_SQL = """
WITH o AS (
  SELECT DISTINCT id, user_id, province_id, order_status, payment_way, consignee_tel,
         total_amount, create_time,
         CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(create_time AS TIMESTAMP) END AS ct,
         TRY_CAST(total_amount AS DECIMAL(18,2)) AS amount
  FROM order_info),
d AS (SELECT *, CAST(ct AS DATE) AS day, strftime(ct, '%H') AS hour FROM o WHERE ct IS NOT NULL)
"""

GMV_DAILY_SQL = PARSED_ORDERS_SQL + """
SELECT day, COUNT(*) AS orders, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount,
       COUNT(*) FILTER (WHERE amount IS NULL) AS bad_amounts
FROM d GROUP BY day
"""

GMV_HOURLY_SQL = PARSED_ORDERS_SQL + """
SELECT day, hour, COUNT(*) AS orders, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
FROM d GROUP BY day, hour
"""

SALES_BY_PROVINCE_SQL = PARSED_ORDERS_SQL + """
SELECT day, province_id, COUNT(*) AS orders, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY day) AS share
FROM d GROUP BY day, province_id
"""

ORDER_STATUS_MIX_SQL = PARSED_ORDERS_SQL + """
SELECT day, order_status, COUNT(*) AS orders, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
FROM d GROUP BY day, order_status
"""

PAYMENT_WAY_MIX_SQL = PARSED_ORDERS_SQL + """
SELECT day, payment_way, COUNT(*) AS orders, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
FROM d GROUP BY day, payment_way
"""

AVERAGE_ORDER_VALUE_DAILY_SQL = PARSED_ORDERS_SQL + """
SELECT day, COUNT(*) AS orders, AVG(CAST(amount AS DOUBLE)) AS avg_amount,
       MIN(amount) AS min_amount, MAX(amount) AS max_amount
FROM d WHERE amount IS NOT NULL GROUP BY day
"""

NEW_BUYERS_DAILY_SQL = PARSED_ORDERS_SQL + """
, b AS (SELECT DISTINCT user_id, day FROM d WHERE user_id IS NOT NULL),
f AS (SELECT user_id, MIN(day) AS first_day FROM b GROUP BY user_id)
SELECT b.day, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE b.day = f.first_day) AS new_buyers
FROM b JOIN f USING (user_id) GROUP BY b.day
"""

REPEAT_BUYERS_SQL = PARSED_ORDERS_SQL + """
SELECT user_id, COUNT(*) AS orders, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount,
       MIN(ct) AS first_order, MAX(ct) AS last_order
FROM o WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) >= 2
"""

MASK_PHONE_TAIL_SQL = """
SELECT DISTINCT id, CASE WHEN consignee_tel IS NOT NULL
                         THEN substring(consignee_tel, 1, 4) || '*******' END AS consignee_tel
FROM order_info
"""

ORDER_REJECTS_SQL = """
WITH o AS (SELECT DISTINCT id, create_time, total_amount, consignee_tel, province_id FROM order_info)
SELECT id, 'bad_time' AS reason FROM o
 WHERE create_time IS NULL
    OR NOT regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    OR TRY_CAST(create_time AS TIMESTAMP) IS NULL
UNION ALL
SELECT id, 'bad_amount' FROM o
 WHERE total_amount IS NULL OR NOT regexp_full_match(total_amount, '-?[0-9]+(\\.[0-9]{0,2})?')
UNION ALL
SELECT id, 'bad_phone' FROM o
 WHERE consignee_tel IS NULL OR NOT regexp_full_match(consignee_tel, '[0-9]{11}')
UNION ALL
SELECT id, 'no_province' FROM o WHERE province_id IS NULL
"""

ORDERS_TABLE_SQL = PARSED_ORDERS_SQL + """
SELECT id, user_id, province_id, order_status, payment_way,
       CASE WHEN consignee_tel IS NOT NULL THEN '*******' || substring(consignee_tel, 8) END AS consignee_tel,
       amount AS total_amount, ct AS create_time, day AS create_date, hour AS create_hour
FROM d
"""
