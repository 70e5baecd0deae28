"""Sale detail: order lines joined to their orders and enriched with the buyer.

A line joins the order whose id equals its ``order_id`` when their capture
times lie within a bound (one hour, inclusive, either side first), the same
rule a stream-stream join with that bound applies. The buyer's profile is the
latest version of the user. Both joins are equi-joins on a key; Spark picks the
strategy from sizes at run time (AQE), and AQE splits skewed keys such as a
reseller's many orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martpulse.functions.time import shop_time, timestamp_day, whole_periods
from martpulse.functions.values import MONEY, money, whole_number
from martpulse.operators.common import once
from martpulse.operators.events import item_clicks
from martpulse.operators.users import latest_users

JOIN_BOUND_SECONDS = 3600


def distinct_lines(order_detail: DataFrame, *cols: str) -> DataFrame:
    """One row per line id, hash-partitioned by ``order_id`` for the join that follows."""
    return once(order_detail.select("id", "order_id", "change_ts", *cols), "id", cluster_by="order_id")


def distinct_order_heads(order_info: DataFrame, day: str | None = None) -> DataFrame:
    """One row per order id: status, buyer, wall-clock creation time, its date, capture time.

    With ``day`` only orders created that day are kept; the prefix test on the
    text reaches the Parquet scan as a pushed filter.
    """
    heads = order_info.select("id", "order_status", "user_id", "create_time", "change_ts")
    if day is not None:
        heads = heads.where(F.col("create_time").startswith(day))
    created = shop_time("create_time")
    heads = (once(heads, "id")
             .select(F.col("id").alias("order_id"), "order_status", "user_id",
                     created.alias("create_time"), created.cast("date").alias("dt"),
                     F.col("change_ts").alias("order_ts")))
    if day is not None:
        heads = heads.where(F.col("dt") == F.lit(day).cast("date"))
    return heads


def lines_captured_near(order_detail: DataFrame, orders: DataFrame, seconds: int) -> DataFrame:
    """Lines captured at most ``seconds`` before the first or after the last of ``orders``; the scan gets the filter."""
    span = orders.agg(F.min("order_ts").alias("first"), F.max("order_ts").alias("last")).first()
    if span["first"] is None:
        return order_detail.where(F.lit(False))
    bound = dt.timedelta(seconds=seconds)
    return order_detail.where(F.col("change_ts").between(F.lit(span["first"] - bound), F.lit(span["last"] + bound)))


def within_bound(line_ts: str, order_ts: str, seconds: int) -> F.Column:
    gap = F.abs(F.unix_micros(F.col(line_ts)) - F.unix_micros(F.col(order_ts)))
    return gap <= F.lit(seconds * 1_000_000)


def buyer_profiles(user_info: DataFrame) -> DataFrame:
    """Latest gender, level and birthday per user id."""
    return latest_users(user_info).select(
        F.col("id").alias("user_id"), F.col("gender").alias("user_gender"),
        "user_level", "birthday")


def sale_rows(order_info: DataFrame, order_detail: DataFrame, user_info: DataFrame,
              day: str | None = None, bound_seconds: int = JOIN_BOUND_SECONDS) -> DataFrame:
    """The wide sale-detail rows: one per order line joined within the bound."""
    orders = distinct_order_heads(order_info, day)
    if day is not None:
        order_detail = lines_captured_near(order_detail, orders, bound_seconds)
    lines = distinct_lines(order_detail, "sku_id", "sku_name", "order_price")
    joined = (lines.join(orders, "order_id")
              .where(within_bound("change_ts", "order_ts", bound_seconds)))
    enriched = joined.join(buyer_profiles(user_info), "user_id", "left")
    return enriched.select(
        F.col("id").alias("order_detail_id"), "order_id", "order_status", "user_id",
        "create_time", "dt", "sku_id", "sku_name",
        money("order_price").alias("sku_price"), "user_gender", "user_level",
        whole_periods(F.col("birthday"), F.col("dt")).alias("user_age"))


def age_band(age: str = "user_age") -> F.Column:
    a = F.col(age)
    return (F.when(a.isNull(), "unknown").when(a < 20, "under_20")
            .when(a < 30, "20_29").otherwise("30_up"))


def sales_by_level_gender(sales: DataFrame) -> DataFrame:
    """Sale rows and item price total per day, buyer level and gender."""
    return (sales.groupBy("dt", "user_level", F.col("user_gender").alias("gender"))
            .agg(F.count("*").alias("lines"), F.sum("sku_price").cast(MONEY).alias("amount")))


def sales_by_age_band(sales: DataFrame) -> DataFrame:
    """Sale rows per day by buyer age band."""
    return sales.groupBy("dt", age_band().alias("band")).agg(F.count("*").alias("lines"))


def order_line_match_status(order_info: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Orders and lines matched on order id with no time bound: matched, order-only, line-only."""
    orders = order_info.select(F.col("id").alias("order_id")).distinct().withColumn("has", F.lit(True))
    lines = (order_detail.select("order_id", "id").groupBy("order_id")
             .agg(F.count_distinct("id").alias("lines")))
    both = orders.join(lines, "order_id", "full_outer")
    has_order = F.coalesce(F.col("has"), F.lit(False))
    n = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    return both.select(
        "order_id", has_order.alias("has_order"), n.alias("lines"),
        F.when(has_order & (n > 0), "matched").when(has_order, "order_only")
        .otherwise("line_only").alias("status"))


def late_order_lines(order_info: DataFrame, order_detail: DataFrame,
                     bound_seconds: int = JOIN_BOUND_SECONDS) -> DataFrame:
    """Lines whose order exists but was captured more than the bound apart."""
    lines = distinct_lines(order_detail)
    orders = once(order_info.select(F.col("id").alias("order_id"), F.col("change_ts").alias("order_ts")),
                  "order_id")
    gap_us = F.unix_micros(F.col("change_ts")) - F.unix_micros(F.col("order_ts"))
    gap_s = F.expr("(unix_micros(change_ts) - unix_micros(order_ts)) div 1000000")
    return (lines.join(orders, "order_id")
            .where(F.abs(gap_us) > F.lit(bound_seconds * 1_000_000))
            .select(F.col("id").alias("line_id"), "order_id", gap_s.cast("long").alias("gap_seconds"),
                    F.when(gap_us < 0, "line_first").otherwise("order_first").alias("side")))


def order_amount_reconciliation(order_info: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Each order's stated amount against the sum of its lines' price times quantity."""
    lines = distinct_lines(order_detail, "order_price", "sku_num")
    price = money("order_price")
    qty = whole_number("sku_num")
    valid = price.isNotNull() & qty.isNotNull()
    per_order = (lines.groupBy("order_id")
                 .agg(F.count("*").alias("lines"),
                      F.count_if(~valid).alias("invalid_lines"),
                      F.sum(F.when(valid, price * qty)).alias("lines_sum")))
    orders = once(order_info.select(F.col("id").alias("order_id"), "total_amount"), "order_id")
    out = (orders.join(per_order, "order_id")
           .withColumn("total_amount", money("total_amount"))
           .withColumn("lines_amount", F.coalesce(F.col("lines_sum"), F.lit(0)).cast(MONEY))
           .withColumn("diff", (F.col("total_amount") - F.col("lines_amount")).cast(MONEY)))
    matches = F.coalesce((F.col("diff") == 0) & (F.col("invalid_lines") == 0), F.lit(False))
    return out.select("order_id", "total_amount", "lines", "invalid_lines", "lines_amount",
                      "diff", matches.alias("matches"))


def _lines_with_orders(order_info: DataFrame, order_detail: DataFrame, *cols: str) -> DataFrame:
    lines = distinct_lines(order_detail, *cols)
    orders = once(order_info.select(F.col("id").alias("order_id"), "create_time",
                                    F.col("change_ts").alias("order_ts")), "order_id")
    return lines.join(orders, "order_id")


def top_skus_by_revenue(order_info: DataFrame, order_detail: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` skus with the highest line revenue on each order day."""
    rows = _lines_with_orders(order_info, order_detail, "sku_id", "order_price", "sku_num")
    price = money("order_price")
    qty = F.col("sku_num").try_cast("decimal(18,4)")
    per_sku = (rows.withColumn("day", shop_time("create_time").cast("date"))
               .where(F.col("day").isNotNull() & price.isNotNull() & qty.isNotNull())
               .groupBy("day", "sku_id")
               .agg(F.sum(price * qty).cast(MONEY).alias("revenue"),
                    F.sum(qty).cast("long").alias("units"),
                    F.count_distinct("order_id").alias("orders")))
    order = Window.partitionBy("day").orderBy(
        F.col("revenue").desc(), F.col("sku_id").try_cast("decimal(38,0)").asc_nulls_last(),
        F.col("sku_id").asc())
    return (per_sku.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("day", "rank", "sku_id", "revenue", "units", "orders"))


def item_click_to_purchase(event_logs: DataFrame, order_info: DataFrame,
                           order_detail: DataFrame) -> DataFrame:
    """Per day and sku: item clicks in the app next to units and orders bought."""
    clicks = (item_clicks(event_logs).groupBy("day", F.col("itemid").alias("sku"))
              .agg(F.count("*").alias("clicks")))
    bought = (_lines_with_orders(order_info, order_detail, "sku_id", "sku_num")
              .select(timestamp_day("order_ts").alias("day"), F.col("sku_id").alias("sku"),
                      "order_id", whole_number("sku_num").alias("qty"))
              .groupBy("day", "sku")
              .agg(F.sum("qty").alias("units"), F.count_distinct("order_id").alias("orders")))
    return (clicks.join(bought, ["day", "sku"], "full_outer")
            .select("day", "sku",
                    F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
                    F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders")))


def _num(c: str) -> F.Column:
    return F.col(c).try_cast("decimal(38,0)")


def sku_pairs_bought_together(order_detail: DataFrame, min_orders: int = 5) -> DataFrame:
    """Sku pairs sharing at least ``min_orders`` baskets, with support and confidence.

    Skus in fewer than ``min_orders`` baskets cannot be in such a pair, so they
    are dropped before baskets are paired (the Apriori bound). The pairing is a
    self-join on the basket id; AQE splits an oversized basket over several tasks.
    """
    baskets = (order_detail.where(F.col("sku_id").isNotNull())
               .select("order_id", "sku_id").distinct())
    support = baskets.groupBy("sku_id").agg(F.count("*").alias("n"))
    frequent = support.where(F.col("n") >= min_orders).select("sku_id")
    kept = baskets.join(frequent, "sku_id", "left_semi")
    a = kept.select("order_id", F.col("sku_id").alias("sku_a"))
    b = kept.select("order_id", F.col("sku_id").alias("sku_b"))
    pairs = (a.join(b, "order_id")
             .where((_num("sku_a") < _num("sku_b"))
                    | ((_num("sku_a") == _num("sku_b")) & (F.col("sku_a") < F.col("sku_b"))))
             .groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders"))
             .where(F.col("orders") >= min_orders))
    sa = support.select(F.col("sku_id").alias("sku_a"), F.col("n").alias("orders_a"))
    sb = support.select(F.col("sku_id").alias("sku_b"), F.col("n").alias("orders_b"))
    return (pairs.join(sa, "sku_a").join(sb, "sku_b")
            .select("sku_a", "sku_b", "orders", "orders_a", "orders_b",
                    (F.col("orders") / F.col("orders_a")).cast("double").alias("confidence")))
