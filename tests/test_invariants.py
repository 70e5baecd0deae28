"""Laws between queries: hours add up to days, shares add up to one, parts to wholes."""

import os
from collections import defaultdict

import pytest

from martpulse.plans import activity, events, orders


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_hours_add_up_to_days(spark, data_dir):
    daily = {r["day"]: r["devices"] for r in activity.dau_daily(spark, data_dir).collect()}
    hourly = defaultdict(int)
    for r in activity.dau_hourly(spark, data_dir).collect():
        hourly[r["day"]] += r["devices"]
    assert dict(hourly) == daily
    gmv = {r["day"]: r["amount"] for r in orders.gmv_daily(spark, data_dir).collect()}
    by_hour = defaultdict(lambda: 0)
    for r in orders.gmv_hourly(spark, data_dir).collect():
        by_hour[r["day"]] += r["amount"] or 0
    assert {d: v for d, v in by_hour.items()} == {d: (v or 0) for d, v in gmv.items()}


def test_new_devices_sum_to_distinct_devices(spark, data_dir):
    rows = activity.new_devices_daily(spark, data_dir).collect()
    assert all(r["new_devices"] <= r["active_devices"] for r in rows)
    profiles = activity.device_profile(spark, data_dir)
    starters = profiles.where("starts > 0").count()
    assert sum(r["new_devices"] for r in rows) == starters


def test_shares_add_up_to_one(spark, data_dir):
    totals = defaultdict(float)
    for r in activity.version_adoption(spark, data_dir).collect():
        totals[r["day"]] += r["share"]
    assert all(abs(t - 1) < 1e-9 for t in totals.values())
    out = defaultdict(float)
    for r in events.page_transitions(spark, data_dir).collect():
        out[r["pgid"]] += r["share"]
    assert all(abs(t - 1) < 1e-9 for t in out.values())
