"""Golden cases for the boundary rules. All rows here are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from martpulse.functions.values import half_up_percent
from martpulse.operators import  sales, search
from tests.helpers import epoch_ms, frame, utc

DAU_ROWS = [  # (log_id, mid, uid, time) -- the third start of m1 arrives first
    (2, "m1", "u1", "2019-08-25 09:10:00"),
    (3, "m1", "u2", "2019-08-25 09:10:02"),
    (4, "m2", "u3", "2019-08-25 09:30:00"),
    (1, "m1", "u1", "2019-08-25 14:00:00"),
    (5, "m3", "u1", "2019-08-25 23:59:59"),
    (6, "m3", "u1", "2019-08-26 00:00:01"),
    (6, "m3", "u1", "2019-08-26 00:00:01"),
]


@pytest.fixture(scope="module")
def golden_starts(spark):
    rows = [dict(log_id=i, mid=m, uid=u, type="startup", ts=epoch_ms(t)) for i, m, u, t in DAU_ROWS]
    return frame(spark, "startup_logs", rows)


BASE = epoch_ms("2019-08-25 10:00:00")
ALERT_DEVICES = {  # device: coupon claims (account, second) and click seconds
    "d1": ([("u1", 1), ("u2", 11), ("u3", 21)], []),
    "d2": ([("u1", 1), ("u2", 11), ("u3", 21)], [15]),
    "d3": ([("u1", 1), ("u1", 11), ("u1", 21)], []),
    "d4": ([("u1", 1), ("u2", 11), ("u3", 301)], []),
    "d5": ([("u1", 11), ("u2", 21), ("u3", 31)], [1]),
    "d6": ([("u1", 1), ("u2", 11), ("u3", 21)], [41]),
}


@pytest.fixture(scope="module")
def golden_events(spark):
    rows, log_id = [], 0
    for mid, (claims, clicks) in ALERT_DEVICES.items():
        for uid, sec in claims:
            log_id += 1
            rows.append(dict(log_id=log_id, mid=mid, uid=uid, evid="coupon", itemid="7", ts=BASE + sec * 1000))
        for sec in clicks:
            log_id += 1
            rows.append(dict(log_id=log_id, mid=mid, uid="u9", evid="clickItem", itemid="8", ts=BASE + sec * 1000))
    rows.append(dict(rows[0]))  # a repeated delivery
    return frame(spark, "event_logs", rows)


def _seconds(ts: dt.datetime) -> int:
    return int((ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000 - BASE) // 1000)


def _order(oid, sec, user="1"):
    return dict(id=oid, user_id=user, order_status="1001", create_time="2019-08-25 09:15:00",
                total_amount="10.00", seq=1, change_ts=utc("2019-08-25 00:00:00") + dt.timedelta(seconds=sec))


def _line(lid, oid, sec):
    return dict(id=lid, order_id=oid, sku_id="9", sku_name="x", order_price="5.00", sku_num="1", seq=1,
                change_ts=utc("2019-08-25 00:00:00") + dt.timedelta(seconds=sec))


def test_order_join_bound_is_inclusive_both_ways(spark):
    orders = frame(spark, "order_info", [_order("o1", 0), _order("o2", 100), _order("o3", 0), _order("o4", 0)])
    lines = frame(spark, "order_detail", [_line("l1", "o1", 0), _line("l2", "o1", 3600), _line("l3", "o2", 10),
                                          _line("l4", "o3", 3601), _line("l9", "o9", 5), _line("l9", "o9", 5)])
    users = frame(spark, "user_info", [dict(id="1", gender="F", birthday="1990-01-01", seq=1,
                                            change_ts=utc("2019-01-01 00:00:00"))])
    joined = sorted(r["order_detail_id"] for r in sales.sale_rows(orders, lines, users).collect())
    assert joined == ["l1", "l2", "l3"]
    status = {r["order_id"]: (r["status"], r["lines"]) for r in sales.order_line_match_status(orders, lines).collect()}
    assert status == {"o1": ("matched", 2), "o2": ("matched", 1), "o3": ("matched", 1),
                      "o4": ("order_only", 0), "o9": ("line_only", 1)}
    late = {r["line_id"]: (r["gap_seconds"], r["side"]) for r in sales.late_order_lines(orders, lines).collect()}
    assert late == {"l4": (3601, "order_first")}


def test_age_in_whole_365_day_periods(spark):
    births = ["1999-08-30", "1999-08-31", "1989-09-01", "1989-09-02"]
    df = spark.createDataFrame([(b,) for b in births], "b string")
    from martpulse.functions.time import whole_periods
    ages = [r[0] for r in df.select(whole_periods(F.col("b").cast("date"), F.lit("2019-08-25").cast("date"))).collect()]
    assert ages == [20, 19, 30, 29]


def test_keyword_matching(spark):
    sales_rows = spark.createDataFrame([("1", "小米Play 手机 64GB")], "order_detail_id string, sku_name string")
    for keyword, hit in [("小米手机", True), ("PLAY", True), ("pla", False), ("  ", False)]:
        terms = search.keyword_terms(spark, keyword)
        assert (search.keyword_hits(sales_rows, terms).count() == 1) is hit, keyword


def test_half_up_percent(spark):
    df = spark.createDataFrame([(1, 16), (1, 3), (2, 3), (0, 5), (0, 0)], "n long, t long")
    got = [r[0] for r in df.select(half_up_percent(F.col("n"), F.col("t"))).collect()]
    assert got == [6.3, 33.3, 66.7, 0.0, 0.0]


def test_pages_partition_the_hits(spark):
    hits = spark.createDataFrame([(str(i).zfill(3), 1.0) for i in range(25)], "order_detail_id string, score double")
    sizes = [search.search_page(hits, p, 10).count() for p in (1, 2, 3, 4)]
    assert sizes == [10, 10, 5, 0]
    ids = [r["order_detail_id"] for p in (1, 2, 3) for r in search.search_page(hits, p, 10).orderBy("position").collect()]
    assert ids == [str(i).zfill(3) for i in range(25)]
    with pytest.raises(ValueError):
        search.search_page(hits, 0, 10)


def test_values_with_a_final_line_break_are_malformed(spark):
    from martpulse.functions.time import shop_time
    from martpulse.functions.values import is_money, iso_date
    row = spark.createDataFrame([("1.00\n", "2026-03-01\n", "2026-03-01 10:00:00\n")], "m string, d string, t string")
    assert tuple(row.select(is_money("m"), iso_date("d"), shop_time("t")).first()) == (False, None, None)


def test_positions_are_given_once(spark):
    from pyspark.sql import functions as F

    from martpulse.operators.common import global_positions
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("k"), F.col("id").cast("string").alias("extra"))
    found = global_positions(rows, [F.col("k")]).agg(F.count("*"), F.count_distinct("position"), F.max("position")).first()
    assert tuple(found) == (1_000_000,) * 3
