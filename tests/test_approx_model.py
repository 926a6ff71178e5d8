"""Approximate summaries against brute force, and forest invariants."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from adlens.plans import approx_reports as A
from adlens.plans import session_reports as SR
from adlens.plans.ad_reports import placement_ratio_points_job
from tests.oracle import duck


@pytest.fixture(scope="module")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quantiles_within_rank_error(spark, request, folder):
    tables = request.getfixturevalue(folder)
    points = defaultdict(list)
    for r in placement_ratio_points_job(spark, tables).collect():
        points[r["placement"]].append(r["romi"])
    got = A.placement_ratio_quantiles_job(spark, tables).collect()
    assert {r["placement"] for r in got} == set(points)
    for r in got:
        values = sorted(points[r["placement"]])
        n = len(values)
        assert r["rows"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, name in zip(A.QUANTILES, ["p25", "p50", "p75", "p95"]):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks, (r["placement"], name)
            assert any(abs(k - exact) <= slack for k in ranks), (r["placement"], name, ranks, exact)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_placements_close_to_exact(spark, request, folder):
    tables = request.getfixturevalue(folder)
    exact = dict(
        duck(tables).execute(
            "SELECT campaign_number, count(DISTINCT placement) FROM ad_performance "
            "WHERE campaign_number IS NOT NULL AND placement IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r[0]: r[1] for r in A.campaign_distinct_placements_approx_job(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 10:
            assert got[k] == n
        assert abs(got[k] - n) <= 0.1 * n


def test_daily_active_users_approx_close_to_exact(spark, small_dir):
    exact = {r["day"]: r["active_users"] for r in SR.daily_active_users_job(spark, small_dir).collect()}
    got = {r["day"]: r["active_users"] for r in A.daily_active_users_approx_job(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= max(0.05 * n, 0.5)


def test_sample_is_a_seeded_subset(spark, small_dir):
    population = placement_ratio_points_job(spark, small_dir)
    n = population.count()
    a = A.placement_points_sample_job(spark, small_dir, fraction=0.05, seed=7)
    b = A.placement_points_sample_job(spark, small_dir, fraction=0.05, seed=7)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    sd = math.sqrt(n * 0.05 * 0.95)
    assert abs(len(rows_a) - 0.05 * n) <= 5 * sd
    left = population.groupBy("placement", "romi").count()
    taken = a.groupBy("placement", "romi").agg(F.count(F.lit(1)).alias("taken"))
    assert taken.join(left, ["placement", "romi"], "left").where(
        F.col("count").isNull() | (F.col("taken") > F.col("count"))
    ).count() == 0
