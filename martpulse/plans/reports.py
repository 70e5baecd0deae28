"""The dashboard's composed reports: headline totals, hourly series and the search result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martpulse.functions.time import MS_PER_DAY, epoch_ms_day, epoch_ms_hour
from martpulse.operators import search as search_ops
from martpulse.operators.orders import distinct_orders
from martpulse.plans import search
from martpulse.sources.tables import read_table

METRICS = ("dau", "order_amount")


def latest_log_day(spark: SparkSession, data_dir: str) -> str:
    """The latest UTC day of the startup log: the dashboard's "today" in a replay."""
    ts = read_table(spark, data_dir, "startup_logs").agg(F.max("ts").alias("t")).first()["t"]
    if ts is None:
        return "1970-01-01"
    return (dt.date(1970, 1, 1) + dt.timedelta(days=ts // MS_PER_DAY)).isoformat()


def _day_bounds_ms(day: dt.date) -> tuple[int, int]:
    start = (day - dt.date(1970, 1, 1)).days * MS_PER_DAY
    return start, start + MS_PER_DAY


def realtime_total_report(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Three rows for day D: active devices, new devices and order amount."""
    d = day or latest_log_day(spark, data_dir)
    the_day = F.lit(d).cast("date")
    starts = read_table(spark, data_dir, "startup_logs").where(F.col("mid").isNotNull())
    per_device = (starts.groupBy("mid")
                  .agg(F.min("ts").alias("first_ts"),
                       F.max(epoch_ms_day("ts") == the_day).alias("active")))
    devices = per_device.agg(
        F.count_if("active").alias("dau"),
        F.count_if(F.col("active") & (epoch_ms_day("first_ts") == the_day)).alias("new_mid"))
    orders = (distinct_orders(read_table(spark, data_dir, "order_info")
                              .where(F.col("create_time").startswith(d)))
              .where(F.col("create_date") == the_day)
              .agg(F.sum("amount").alias("order_amount")))
    return headline_rows(devices, devices, orders)


def headline_rows(active: DataFrame, new: DataFrame, orders: DataFrame) -> DataFrame:
    """The three headline figures as rows, from one-row frames with ``dau``, ``new_mid`` and ``order_amount``."""
    rows = [("dau", "Daily active devices", active), ("new_mid", "New devices", new), ("order_amount", "Order amount", orders)]
    parts = [frame.select(F.lit(i).alias("id"), F.lit(name).alias("name"), F.col(i).cast("double").alias("value"))
             for i, name, frame in rows]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _hours(spark: SparkSession) -> DataFrame:
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))


def realtime_hours_report(spark: SparkSession, data_dir: str, metric: str = "dau",
                          day: str | None = None) -> DataFrame:
    """24 rows, hour 00..23: the metric on day D and on the day before; empty hours are 0."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    d = dt.date.fromisoformat(day or latest_log_day(spark, data_dir))
    y = d - dt.timedelta(days=1)
    today, yesterday = F.lit(d.isoformat()).cast("date"), F.lit(y.isoformat()).cast("date")
    if metric == "dau":
        lo, _ = _day_bounds_ms(y)
        _, hi = _day_bounds_ms(d)
        starts = (read_table(spark, data_dir, "startup_logs")
                  .where(F.col("mid").isNotNull() & (F.col("ts") >= lo) & (F.col("ts") < hi)))
        first = (starts.groupBy(epoch_ms_day("ts").alias("day"), "mid")
                 .agg(F.min("ts").alias("first_ts")))
        series = (first.groupBy(epoch_ms_hour("first_ts").alias("hour"))
                  .agg(F.count_if(F.col("day") == today).cast("double").alias("today"),
                       F.count_if(F.col("day") == yesterday).cast("double").alias("yesterday")))
    else:
        raw = read_table(spark, data_dir, "order_info").where(
            F.col("create_time").startswith(d.isoformat()) | F.col("create_time").startswith(y.isoformat()))
        orders = distinct_orders(raw)
        series = (orders.groupBy(F.col("create_hour").alias("hour"))
                  .agg(F.sum(F.when(F.col("create_date") == today, F.col("amount"))).cast("double").alias("today"),
                       F.sum(F.when(F.col("create_date") == yesterday, F.col("amount"))).cast("double")
                       .alias("yesterday")))
    return (_hours(spark).join(series, "hour", "left")
            .select("hour", F.coalesce("today", F.lit(0.0)).alias("today"),
                    F.coalesce("yesterday", F.lit(0.0)).alias("yesterday")))


def realtime_hours_amount(spark: SparkSession, data_dir: str, day: str = "2026-03-10") -> DataFrame:
    """Hourly order amount of a day next to the day before."""
    return realtime_hours_report(spark, data_dir, metric="order_amount", day=day)


def _option(label: str, col: str):
    return F.struct(F.lit(label).alias("name"), F.col(col).alias("value"))


def sale_search_report(spark: SparkSession, data_dir: str, day: str | None = None,
                       keyword: str = search.DEFAULT_KEYWORD, page: int = search.DEFAULT_PAGE,
                       size: int = search.DEFAULT_PAGE_SIZE) -> DataFrame:
    """One nested row for a day and keyword: total, gender and age-band charts, one ranked page."""
    d = day or search.latest_order_day(spark, data_dir)
    sales = search.day_sales_once(spark, data_dir, d)
    terms = search_ops.keyword_terms(spark, keyword)
    shares = search_ops.hit_shares(search_ops.keyword_hits(sales, terms))
    stat = F.array(
        F.struct(F.lit("Gender share").alias("title"),
                 F.array(_option("M", "male_pct"), _option("F", "female_pct")).alias("options")),
        F.struct(F.lit("Age share").alias("title"),
                 F.array(_option("under 20", "under_20_pct"), _option("20 to 29", "age_20_29_pct"),
                         _option("30 and over", "age_30_up_pct")).alias("options")))
    head = shares.select(F.lit(d).cast("date").alias("day"), F.lit(keyword).alias("keyword"),
                         "total", stat.alias("stat"))
    page_rows = search_ops.search_page(search_ops.bm25_scores(spark, sales, terms), page, size)
    detail = page_rows.agg(F.sort_array(F.collect_list(F.struct(
        "position", "order_detail_id", "order_id", "order_status", "user_id", "create_time", "dt",
        "sku_id", "sku_name", "sku_price", "user_gender", "user_level", "user_age",
        "score"))).alias("detail"))
    both = head.unionByName(detail, allowMissingColumns=True)
    return both.agg(*[F.first(c, ignorenulls=True).alias(c)
                      for c in ["day", "keyword", "total", "stat", "detail"]])


# Reference SQL (DuckDB, one view per input table) for the reports on their default day.

REALTIME_TOTAL_REPORT_SQL = """
WITH p AS (SELECT CAST(epoch_ms(max(ts)) AS DATE) AS d FROM startup_logs),
s AS (SELECT mid, MIN(ts) AS f, bool_or(CAST(epoch_ms(ts) AS DATE) = (SELECT d FROM p)) AS a
      FROM startup_logs WHERE mid IS NOT NULL GROUP BY mid),
o AS (SELECT DISTINCT id, create_time, TRY_CAST(total_amount AS DECIMAL(18,2)) AS amount FROM order_info
      WHERE regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND CAST(TRY_CAST(create_time AS TIMESTAMP) AS DATE) = (SELECT d FROM p))
SELECT 'dau' AS id, 'Daily active devices' AS name, CAST(COUNT(*) FILTER (WHERE a) AS DOUBLE) AS value FROM s
UNION ALL
SELECT 'new_mid', 'New devices',
       CAST(COUNT(*) FILTER (WHERE a AND CAST(epoch_ms(f) AS DATE) = (SELECT d FROM p)) AS DOUBLE) FROM s
UNION ALL
SELECT 'order_amount', 'Order amount', CAST(SUM(amount) AS DOUBLE) FROM o
"""

_HOURS_SQL = """
WITH p AS (SELECT CAST(epoch_ms(max(ts)) AS DATE) AS d FROM startup_logs),
h AS (SELECT lpad(CAST(range AS VARCHAR), 2, '0') AS hour FROM range(24))
"""

REALTIME_HOURS_DAU_SQL = _HOURS_SQL + """
, f AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, mid, MIN(ts) AS t FROM startup_logs
        WHERE mid IS NOT NULL GROUP BY 1, 2),
g AS (SELECT strftime(epoch_ms(t), '%H') AS hour,
             COUNT(*) FILTER (WHERE day = (SELECT d FROM p)) AS today,
             COUNT(*) FILTER (WHERE day = (SELECT d FROM p) - 1) AS yesterday FROM f GROUP BY 1)
SELECT h.hour, CAST(coalesce(g.today, 0) AS DOUBLE) AS today,
       CAST(coalesce(g.yesterday, 0) AS DOUBLE) AS yesterday
FROM h LEFT JOIN g USING (hour)
"""
