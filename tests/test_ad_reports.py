"""Ad reports against their DuckDB reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from adlens.plans import ad_reports as R
from tests.oracle import assert_same, duck

CASES = [
    (R.row_cost_per_conversion_job, R.ROW_COST_PER_CONVERSION_SQL),
    (R.placement_ratio_points_job, R.PLACEMENT_RATIO_POINTS_SQL),
    (R.daily_campaign_cost_job, R.DAILY_CAMPAIGN_COST_SQL),
    (R.daily_total_cost_job, R.DAILY_TOTAL_COST_SQL),
    (R.daily_campaign_usage_job, R.DAILY_CAMPAIGN_USAGE_SQL),
    (R.daily_campaign_summary_job, R.DAILY_CAMPAIGN_SUMMARY_SQL),
    (R.monthly_campaign_mean_ratio_job, R.MONTHLY_CAMPAIGN_MEAN_RATIO_SQL),
    (R.monthly_pooled_ratio_job, R.MONTHLY_POOLED_RATIO_SQL),
    (R.monthly_pooled_ratio_ordered_job, R.MONTHLY_POOLED_RATIO_ORDERED_SQL),
    (R.monthly_ratio_three_ways_job, R.MONTHLY_RATIO_THREE_WAYS_SQL),
    (R.monthly_usage_report_job, R.MONTHLY_USAGE_REPORT_SQL),
    (R.campaign_natural_order_job, R.CAMPAIGN_NATURAL_ORDER_SQL),
    (R.campaign_daily_series_job, R.CAMPAIGN_DAILY_SERIES_SQL),
    (R.campaign_missing_days_job, R.CAMPAIGN_MISSING_DAYS_SQL),
    (R.calendar_empty_days_job, R.CALENDAR_EMPTY_DAYS_SQL),
    (R.cost_and_ratio_report_job, R.COST_AND_RATIO_REPORT_SQL),
    (R.selected_cost_series_job, R.SELECTED_COST_SERIES_SQL),
    (R.engagement_conversions_report_job, R.ENGAGEMENT_CONVERSIONS_REPORT_SQL),
    (R.above_threshold_ranking_job, R.ABOVE_THRESHOLD_RANKING_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)
