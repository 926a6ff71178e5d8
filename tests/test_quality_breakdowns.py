"""Load checks and breakdowns against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from adlens.plans import ad_quality as Q
from adlens.plans import breakdowns as B
from tests.oracle import assert_same, duck

CASES = [
    (Q.ads_quality_report_job, Q.ADS_QUALITY_REPORT_SQL),
    (Q.ads_date_quarantine_job, Q.ADS_DATE_QUARANTINE_SQL),
    (Q.ads_duplicate_rows_job, Q.ADS_DUPLICATE_ROWS_SQL),
    (Q.delivery_lag_profile_job, Q.DELIVERY_LAG_PROFILE_SQL),
    (B.engagement_campaign_rollup_job, B.ENGAGEMENT_CAMPAIGN_ROLLUP_SQL),
    (B.measure_cube_job, B.MEASURE_CUBE_SQL),
    (B.top_placements_by_cost_job, B.TOP_PLACEMENTS_BY_COST_SQL),
    (B.campaign_monthly_rank_job, B.CAMPAIGN_MONTHLY_RANK_SQL),
    (B.campaign_cumulative_cost_job, B.CAMPAIGN_CUMULATIVE_COST_SQL),
    (B.ratio_histogram_job, B.RATIO_HISTOGRAM_SQL),
    (B.campaign_funnel_job, B.CAMPAIGN_FUNNEL_SQL),
    (B.placement_month_over_month_job, B.PLACEMENT_MONTH_OVER_MONTH_SQL),
    (Q.late_cost_restatement_job, Q.LATE_COST_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


def test_quality_report_lists_every_check(spark, small_dir):
    checks = {r["check"] for r in Q.ads_quality_report_job(spark, small_dir).collect()}
    assert checks == set(Q.QUALITY_CHECKS)
