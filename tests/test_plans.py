"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

import os

import pytest

from martpulse.plans import activity, alerts, events, orders, reports, search


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("query", [activity.dau_hourly, activity.device_profile, events.event_mix_daily,
                                   orders.gmv_daily, alerts.alert_daily_summary,
                                   search.keyword_search_page, reports.realtime_total_report])
def test_no_python_evaluation(spark, data_dir, query):
    plan = _plan(query(spark, data_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_day_search_pushes_prefix_filter(spark, data_dir):
    plan = _plan(search.keyword_hit_shares(spark, data_dir, day="2026-03-02"))
    assert "StringStartsWith(create_time,2026-03-02)" in plan


def test_hours_report_pushes_time_range(spark, data_dir):
    plan = _plan(reports.realtime_hours_report(spark, data_dir, day="2026-03-02"))
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(activity.dau_hourly(spark, data_dir))
    assert "ReadSchema: struct<mid:string,ts:bigint>" in plan or "struct<mid:string,ts:bigint>" in plan
