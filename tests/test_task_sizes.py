"""Shuffles get more partitions with more input, so that the memory of a task does not grow with it."""

import pytest

from martpulse import session
from martpulse.plans import activity, alerts
from martpulse.sources.tables import SCHEMAS
from martpulse.streaming import live_counts

QUERIES = [
    alerts.sliding_device_activity,
    alerts.alerted_account_orders,
    alerts.coupon_alert_minutes,
    alerts.coupon_alerts,
    activity.device_profile,
    alerts.alert_daily_summary,
    alerts.alerted_account_profiles,
    live_counts.events_per_minute_stream,
    live_counts.rolling_active_devices,
]


@pytest.fixture(scope="module")
def few_events(spark, tmp_path_factory):
    """Three invented events in otherwise empty tables."""
    folder = str(tmp_path_factory.mktemp("few"))
    events = [{"log_id": i, "mid": "m", "uid": str(i), "evid": "coupon", "itemid": "7", "ts": 1_000_000 + i} for i in range(3)]
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(events if name == "event_logs" else [], schema).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_shuffles_are_sized_by_the_input(spark, few_events, monkeypatch, query):
    sized = []
    monkeypatch.setattr(session, "partitions_for", lambda rows, per_partition: sized.append(rows) or 9)
    query(spark, few_events).collect()
    assert 3 in sized


def test_settings_are_restored(spark):
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = [spark.conf.get(n) for n in names]
    with session.sized_shuffles(spark, 10_000_000):
        assert spark.conf.get(names[0]) == "40"
    assert [spark.conf.get(n) for n in names] == before
