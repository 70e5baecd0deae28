"""Order revenue: the parsed order table and its daily, hourly and group totals.

Order times are the shop's wall clock, read as written; amounts are two-place
decimals, so sums do not depend on row order. Every order id counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martpulse.functions.text import mask_phone_tail
from martpulse.functions.time import shop_time
from martpulse.functions.values import MONEY, PHONE_PATTERN, is_money, money
from martpulse.operators.common import once


def parse_orders(order_info: DataFrame) -> DataFrame:
    """Orders with typed columns: create_time (TIMESTAMP_NTZ), create_date, create_hour, amount."""
    created = shop_time("create_time")
    return (order_info
            .withColumn("create_ts", created)
            .withColumn("create_date", created.cast("date"))
            .withColumn("create_hour", F.when(created.isNotNull(), F.substring("create_time", 12, 2)))
            .withColumn("amount", money("total_amount")))


def distinct_orders(order_info: DataFrame, *cols: str, cluster_by: str | None = None) -> DataFrame:
    """One parsed row per order id with the requested source columns."""
    base = order_info.select("id", "create_time", "total_amount", *cols)
    return parse_orders(once(base, "id", cluster_by=cluster_by))


def _dated(order_info: DataFrame, *cols: str) -> DataFrame:
    return distinct_orders(order_info, *cols).where(F.col("create_date").isNotNull())


def _totals() -> list:
    return [F.count("*").alias("orders"), F.sum("amount").cast(MONEY).alias("amount")]


def gmv_daily(order_info: DataFrame) -> DataFrame:
    """Orders, amount and skipped amounts per order day."""
    return (_dated(order_info).groupBy(F.col("create_date").alias("day"))
            .agg(*_totals(), F.count_if(F.col("amount").isNull()).alias("bad_amounts")))


def gmv_hourly(order_info: DataFrame) -> DataFrame:
    """Orders and amount per order day and hour; hours add up to the day."""
    return (_dated(order_info)
            .groupBy(F.col("create_date").alias("day"), F.col("create_hour").alias("hour"))
            .agg(*_totals()))


def _day_group(order_info: DataFrame, key: str) -> DataFrame:
    return (_dated(order_info, key).groupBy(F.col("create_date").alias("day"), key)
            .agg(*_totals()))


def sales_by_province(order_info: DataFrame) -> DataFrame:
    """Orders, amount and share of the day's orders per province."""
    day_orders = F.sum("orders").over(Window.partitionBy("day"))
    return (_day_group(order_info, "province_id")
            .withColumn("share", (F.col("orders") / day_orders).cast("double")))


def order_status_mix(order_info: DataFrame) -> DataFrame:
    """Orders and amount per day by order status."""
    return _day_group(order_info, "order_status")


def payment_way_mix(order_info: DataFrame) -> DataFrame:
    """Orders and amount per day by payment way; unpaid orders form the NULL group."""
    return _day_group(order_info, "payment_way")


def average_order_value_daily(order_info: DataFrame) -> DataFrame:
    """Mean, smallest and largest valid order amount per day."""
    return (_dated(order_info).where(F.col("amount").isNotNull())
            .groupBy(F.col("create_date").alias("day"))
            .agg(F.count("*").alias("orders"),
                 F.avg(F.col("amount").cast("double")).alias("avg_amount"),
                 F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount")))


def new_buyers_daily(order_info: DataFrame) -> DataFrame:
    """Buyers per day and those ordering for the first time in the data."""
    buyer_days = (_dated(order_info, "user_id").where(F.col("user_id").isNotNull())
                  .select("user_id", F.col("create_date").alias("day")).distinct())
    first = F.min("day").over(Window.partitionBy("user_id"))
    return (buyer_days.withColumn("first_day", first)
            .groupBy("day")
            .agg(F.count("*").alias("buyers"),
                 F.count_if(F.col("day") == F.col("first_day")).alias("new_buyers")))


def repeat_buyers(order_info: DataFrame, min_orders: int = 2) -> DataFrame:
    """Buyers with at least ``min_orders`` orders: count, amount, first and last order."""
    orders = distinct_orders(order_info, "user_id").where(F.col("user_id").isNotNull())
    return (orders.groupBy("user_id")
            .agg(F.count("*").alias("orders"), F.sum("amount").cast(MONEY).alias("amount"),
                 F.min("create_ts").alias("first_order"), F.max("create_ts").alias("last_order"))
            .where(F.col("orders") >= min_orders))


def approx_amount_quantiles(order_info: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of order amounts per day.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group, so
    its rank error is at most orders/accuracy and its memory does not grow with
    the day's orders; every result is an amount of some order.
    """
    valid = _dated(order_info).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (valid.groupBy(F.col("create_date").alias("day"))
            .agg(F.count("*").alias("orders"), q.alias("q"))
            .select("day", "orders", F.col("q")[0].cast(MONEY).alias("p50"),
                    F.col("q")[1].cast(MONEY).alias("p90"), F.col("q")[2].cast(MONEY).alias("p99")))


def mask_phone_tail_table(order_info: DataFrame) -> DataFrame:
    """Each order's phone with only its first four characters visible."""
    return (once(order_info.select("id", "consignee_tel"), "id")
            .select("id", mask_phone_tail("consignee_tel").alias("consignee_tel")))


def order_rejects(order_info: DataFrame) -> DataFrame:
    """One row per (order id, broken rule): the quarantine side output of order ingestion."""
    rows = once(order_info.select("id", "create_time", "total_amount", "consignee_tel",
                                  "province_id"), "id")
    reasons = F.array(
        F.when(shop_time("create_time").isNull(), F.lit("bad_time")),
        F.when(~is_money("total_amount"), F.lit("bad_amount")),
        F.when(F.col("consignee_tel").isNull() | ~F.col("consignee_tel").rlike(PHONE_PATTERN),
               F.lit("bad_phone")),
        F.when(F.col("province_id").isNull(), F.lit("no_province")))
    return (rows.select("id", F.explode(F.array_compact(reasons)).alias("reason")))
