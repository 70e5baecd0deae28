"""Queries without reference SQL, checked against brute-force versions in plain Python."""

import json
import math
import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from martpulse.operators import graph as graph_ops
from martpulse.operators.quality import lateness
from martpulse.plans import activity, events, graph, orders, reports


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _duck(sql, data_dir):
    con = duckdb.connect()
    for name in ["startup_logs", "event_logs", "order_info", "log_posts"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def test_approx_daily_devices_within_five_percent(spark, data_dir):
    exact = dict(_duck("""SELECT CAST(epoch_ms(ts) AS DATE), COUNT(DISTINCT mid) FROM (
        SELECT mid, ts FROM startup_logs UNION ALL SELECT mid, ts FROM event_logs) WHERE mid IS NOT NULL GROUP BY 1""",
                       data_dir))
    got = {r["day"]: r["devices"] for r in activity.approx_daily_devices(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, day


def test_approx_top_items_bounds(spark, data_dir):
    counts = _duck("""SELECT CAST(epoch_ms(ts) AS DATE) AS day, itemid, COUNT(*) FROM (
        SELECT DISTINCT log_id, ts, itemid FROM event_logs WHERE evid = 'clickItem' AND itemid IS NOT NULL)
        GROUP BY 1, 2""", data_dir)
    truth, total = defaultdict(dict), defaultdict(int)
    for day, item, n in counts:
        truth[day][item] = n
        total[day] += n
    got = {(r["day"], r["itemid"]): r["clicks"] for r in events.approx_top_items(spark, data_dir).collect()}
    for day, items in truth.items():
        c = total[day]
        for item, n in items.items():
            if n >= 0.01 * c:
                assert (day, item) in got
            if n < 0.005 * c:
                assert (day, item) not in got
            if (day, item) in got:
                assert abs(got[(day, item)] - n) <= 0.001 * c


def test_approx_quantiles_rank_bounds(spark, data_dir):
    rows = _duck("""SELECT CAST(TRY_CAST(create_time AS TIMESTAMP) AS DATE), TRY_CAST(total_amount AS DECIMAL(18,2))
        FROM (SELECT DISTINCT id, create_time, total_amount FROM order_info)
        WHERE regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND TRY_CAST(total_amount AS DECIMAL(18,2)) IS NOT NULL""", data_dir)
    by_day = defaultdict(list)
    for day, amount in rows:
        by_day[day].append(amount)
    for r in orders.approx_order_amount_quantiles(spark, data_dir).collect():
        values = sorted(by_day[r["day"]])
        n = len(values)
        assert r["orders"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_components_match_union_find(spark, data_dir):
    rows = _duck("""SELECT uid, mid FROM startup_logs WHERE uid IS NOT NULL
                    UNION ALL SELECT uid, mid FROM event_logs WHERE uid IS NOT NULL""", data_dir)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for uid, mid in rows:
        find(("u", uid))
        if mid is not None:
            parent[find(("u", uid))] = find(("d", mid))
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        uids = sorted(n[1] for n in nodes if n[0] == "u")
        devices = sum(1 for n in nodes if n[0] == "d")
        for u in uids:
            expected[u] = (uids[0], len(uids), devices)
    got = {r["uid"]: (r["component"], r["accounts"], r["devices"])
           for r in graph.account_device_components(spark, data_dir).collect()}
    assert got == expected


def test_page_rank_matches_dense_power_iteration(spark, data_dir):
    rows = _duck("""SELECT pgid, npgid, COUNT(*) FROM (SELECT DISTINCT log_id, pgid, npgid FROM event_logs
                    WHERE pgid IS NOT NULL AND npgid IS NOT NULL) GROUP BY 1, 2""", data_dir)
    pages = sorted({p for p, _, _ in rows} | {q for _, q, _ in rows})
    index = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    w = np.zeros((n, n))
    for p, q, c in rows:
        w[index[p], index[q]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {row["page"]: (row["rank"], row["position"]) for row in graph.page_rank(spark, data_dir).collect()}
    assert len(got) == n
    for p in pages:
        assert abs(got[p][0] - r[index[p]]) <= 1e-6 * r[index[p]]
    order = sorted(pages, key=lambda p: (-r[index[p]], int(p)))
    assert [got[p][1] for p in order] == list(range(1, n + 1))


def test_page_rank_with_dangling_pages(spark):
    edges = spark.createDataFrame([("a", "b", 2.0), ("b", "c", 1.0), ("a", "c", 1.0)], "src string, dst string, weight double")
    got = {r["page"]: r["rank"] for r in graph_ops.page_rank(edges).collect()}
    # exact fixed point: a -> b (2/3), a -> c (1/3), b -> c, c dangling
    m = np.array([[0, 2 / 3, 1 / 3], [0, 0, 1], [1 / 3, 1 / 3, 1 / 3]])
    exact = np.linalg.solve(np.eye(3) - 0.85 * m.T, np.full(3, 0.15 / 3))
    for page, value in zip("abc", exact):
        assert abs(got[page] - value) <= 1e-6 * value


def test_lateness_carries_across_blocks(spark):
    ts = [5, 1, 9, 2, 2, 20, 3, 30, 1, 4]  # made-up arrival order by log_id
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "log_id long, ts long")
    got = {r["log_id"]: r["lateness_ms"] for r in lateness(df, block=3).collect()}
    expected, running = {}, None
    for i, t in enumerate(ts):
        expected[i] = max(0, running - t) if running is not None else 0
        running = t if running is None else max(running, t)
    assert got == expected


def test_sale_search_report_is_one_nested_row(spark, data_dir):
    rows = reports.sale_search_report(spark, data_dir).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["total"] >= len(r["detail"]) and [d["position"] for d in r["detail"]] == list(range(1, len(r["detail"]) + 1))
    with pytest.raises(ValueError):
        reports.realtime_hours_report(spark, data_dir, metric="other")
