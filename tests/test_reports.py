"""The DataFrame-level reports equal the table-folder jobs."""

from __future__ import annotations

import os

import pytest

from adlens import reports
from adlens.plans import ad_reports


@pytest.fixture(scope="module")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _equal(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(
    "report,job",
    [
        (reports.report_cost_and_ratio, ad_reports.cost_and_ratio_report_job),
        (reports.report_usage, ad_reports.monthly_usage_report_job),
        (reports.report_placement, ad_reports.placement_ratio_points_job),
        (reports.report_engagement, ad_reports.engagement_conversions_report_job),
        (reports.report_above_threshold, ad_reports.above_threshold_ranking_job),
    ],
    ids=lambda f: getattr(f, "__name__", "x"),
)
def test_reports_equal_jobs(spark, odd_dir, report, job):
    raw = spark.read.parquet(f"{odd_dir}/ad_performance.parquet")
    _equal(report(raw), job(spark, odd_dir))
