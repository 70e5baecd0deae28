"""In-app event analytics: event mix, funnels, item clicks and page navigation.

Rows that repeat a ``log_id`` are copies; counts of events are taken after one
dedup shuffle of the few columns each query needs, distinct counts of devices
and accounts are insensitive to copies anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martpulse.functions.time import epoch_ms_day
from martpulse.operators.common import clicked_flag, once


def _events(event_logs: DataFrame, *cols: str) -> DataFrame:
    return once(event_logs.select("log_id", "ts", *cols), "log_id").withColumn("day", epoch_ms_day("ts"))


def event_mix_daily(event_logs: DataFrame) -> DataFrame:
    """Events, devices and accounts per day and event kind (NULL kind is its own group)."""
    return (_events(event_logs, "evid", "mid", "uid")
            .groupBy("day", "evid")
            .agg(F.count("*").alias("events"),
                 F.count_distinct("mid").alias("devices"),
                 F.count_distinct("uid").alias("accounts")))


def event_funnel_daily(event_logs: DataFrame) -> DataFrame:
    """Per day: active devices, devices that clicked, carted, and did both."""
    per_device = (event_logs.where(F.col("mid").isNotNull())
                  .select("mid", epoch_ms_day("ts").alias("day"),
                          clicked_flag().alias("click"),
                          F.coalesce(F.col("evid") == "addCart", F.lit(False)).alias("cart"))
                  .groupBy("day", "mid")
                  .agg(F.max("click").alias("clicked"), F.max("cart").alias("carted")))
    return (per_device.groupBy("day")
            .agg(F.count("*").alias("active"),
                 F.count_if("clicked").alias("clicked"),
                 F.count_if("carted").alias("carted"),
                 F.count_if(F.col("clicked") & F.col("carted")).alias("clicked_and_carted")))


def item_clicks(event_logs: DataFrame) -> DataFrame:
    """Distinct item-click events with their day: (log_id, day, itemid, mid)."""
    clicks = event_logs.where((F.col("evid") == "clickItem") & F.col("itemid").isNotNull())
    return _events(clicks, "itemid", "mid")


def top_items_daily(event_logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked items of each day, ties by item id as a number."""
    per_item = (item_clicks(event_logs).groupBy("day", "itemid")
                .agg(F.count("*").alias("clicks"), F.count_distinct("mid").alias("devices")))
    order = Window.partitionBy("day").orderBy(
        F.col("clicks").desc(), F.col("itemid").try_cast("decimal(38,0)").asc_nulls_last(),
        F.col("itemid").asc())
    return (per_item.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("day", "rank", "itemid", "clicks", "devices"))


def page_moves(event_logs: DataFrame) -> DataFrame:
    """Distinct events that move from a page to a next page."""
    moves = event_logs.where(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
    return once(moves.select("log_id", "pgid", "npgid", "mid"), "log_id")


def page_views_daily(event_logs: DataFrame) -> DataFrame:
    """Per day and page: events on the page, distinct devices, and moves to another page."""
    rows = _events(event_logs.where(F.col("pgid").isNotNull()), "pgid", "npgid", "mid")
    leaves = F.col("npgid").isNotNull() & (F.col("npgid") != F.col("pgid"))
    return (rows.groupBy("day", "pgid")
            .agg(F.count("*").alias("views"), F.count_distinct("mid").alias("devices"),
                 F.count_if(leaves).alias("exits")))


def page_transitions(event_logs: DataFrame) -> DataFrame:
    """Edge list of the navigation graph: moves, devices and share of the source page's moves."""
    edges = (page_moves(event_logs).groupBy("pgid", "npgid")
             .agg(F.count("*").alias("moves"), F.count_distinct("mid").alias("devices")))
    out_weight = F.sum("moves").over(Window.partitionBy("pgid"))
    return edges.withColumn("share", (F.col("moves") / out_weight).cast("double"))


def device_activity_daily(event_logs: DataFrame) -> DataFrame:
    """Per device and day: coupon accounts and items, events, and whether it clicked an item."""
    rows = _events(event_logs.where(F.col("mid").isNotNull()), "mid", "uid", "evid", "itemid")
    coupon = F.col("evid") == "coupon"
    return (rows.groupBy("day", "mid")
            .agg(F.array_sort(F.collect_set(F.when(coupon, F.col("uid")))).alias("coupon_uids"),
                 F.array_sort(F.collect_set(F.when(coupon, F.col("itemid")))).alias("coupon_items"),
                 F.count("*").alias("events"),
                 F.max(clicked_flag()).alias("clicked")))


def multi_device_coupon_accounts(event_logs: DataFrame, min_devices: int = 3) -> DataFrame:
    """Accounts claiming coupons from at least ``min_devices`` devices on one day."""
    claims = event_logs.where((F.col("evid") == "coupon") & F.col("uid").isNotNull()
                              & F.col("mid").isNotNull())
    per_account = (_events(claims, "uid", "mid").groupBy("day", "uid")
                   .agg(F.count("*").alias("claims"),
                        F.array_sort(F.collect_set("mid")).alias("mids")))
    return (per_account.withColumn("devices", F.size("mids").cast("long"))
            .where(F.col("devices") >= min_devices)
            .select("day", "uid", "devices", "claims", "mids"))


def approx_top_items(event_logs: DataFrame, support: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Items with at least ``support`` of a day's clicks, from a mergeable sketch of ``counters`` counters a day.

    Counts may be a little high or low; items from three quarters of the bound up
    are reported, so none above it is missed and none below half of it is named.
    """
    top = F.expr(f"approx_top_k(itemid, {int(2 / support)}, {counters})")
    per_day = item_clicks(event_logs).groupBy("day").agg(top.alias("top"), F.count("*").alias("all"))
    return (per_day.select("day", "all", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.col("all") * (support * 0.75))
            .select("day", F.col("t.item").alias("itemid"), F.col("t.count").cast("long").alias("clicks")))
