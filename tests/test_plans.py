"""Physical plan shape: no Cartesian products or nested-loop joins, no
Python UDFs, filters and column pruning at the scan, and no shuffle in
row-level jobs."""

from __future__ import annotations

import os

import pytest

from adlens.plans import ad_quality, ad_reports, approx_reports, breakdowns, load, session_reports
from adlens.schema import AD_ROW_SCHEMA

JOBS = [
    ad_reports.row_cost_per_conversion_job,
    ad_reports.daily_campaign_cost_job,
    ad_reports.daily_total_cost_job,
    ad_reports.monthly_usage_report_job,
    ad_reports.monthly_ratio_three_ways_job,
    ad_reports.campaign_missing_days_job,
    ad_reports.cost_and_ratio_report_job,
    ad_reports.above_threshold_ranking_job,
    ad_reports.engagement_conversions_report_job,
    ad_quality.ads_quality_report_job,
    ad_quality.delivery_lag_profile_job,
    breakdowns.measure_cube_job,
    breakdowns.campaign_cumulative_cost_job,
    breakdowns.top_placements_by_cost_job,
    session_reports.request_validity_job,
    session_reports.request_rejection_reasons_job,
    session_reports.account_activity_summary_job,
    session_reports.concurrent_sessions_peak_job,
    session_reports.hourly_live_sessions_job,
    session_reports.session_store_merge_job,
    approx_reports.placement_ratio_quantiles_job,
    approx_reports.daily_active_users_approx_job,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def plan_text(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pairs_and_no_python(spark, tiny_dir, job):
    text = plan_text(job(spark, tiny_dir))
    for word in FORBIDDEN:
        assert word not in text, word


def test_row_level_points_do_not_shuffle(spark, tiny_dir):
    text = plan_text(ad_reports.placement_ratio_points_job(spark, tiny_dir))
    assert "Exchange" not in text


def test_selection_and_pruning_reach_the_scan(spark, tiny_dir):
    df = ad_reports.engagement_conversions_report_job(spark, tiny_dir, campaigns=["camp 1"])
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(campaign_number" in text or "EqualTo(campaign_number" in text
    assert "placement" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_classifying_a_row_looks_its_month_up_only_a_few_times(spark):
    """Each copy of the lookup lengthens the code that runs for every row,
    until Java no longer compiles it."""
    row = ("May", 3, "camp 1", "High", "wide", "web:1", 9, 3.0, 1, 1.0, 1, 1.0, None)  # made up for the test
    rows = spark.createDataFrame([row], AD_ROW_SCHEMA)
    text = load.classify(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < text.count("December") <= 4
