"""Hand-worked cases on small made-up inputs, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlens.operators import sessions as S
from adlens.plans import ad_reports as R
from adlens.plans import breakdowns as B
from adlens.schema import AD_ROW_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 7, 1, tzinfo=UTC)

# Made-up ad rows for the test: eight rows over three campaigns and three
# months, with a null placement, a null engagement and a ratio of exactly 1.
GOLDEN = [
    ("April", 1, "camp 1", "High", "b1", "p1", 1000, 10.0, 20, 12.0, 2, 200.0),
    ("April", 1, "camp 1", "Low", "b2", "p2", 500, 6.0, 5, 3.0, 0, 0.0),
    ("April", 1, "camp 2", "High", "b1", None, 800, 4.0, 8, 5.0, 4, 120.0),
    ("April", 2, "camp 1", "High", "b1", "p1", 900, 9.0, 9, 6.0, 1, 80.0),
    ("April", 4, "camp 10", "Medium", "b2", "p2", 300, 3.0, 12, 7.0, 6, 90.0),
    ("April", 4, "camp 2", None, "b1", "p1", 700, 8.0, 7, 4.0, 2, 60.0),
    ("May", 1, "camp 1", "Low", "b2", "p2", 200, 5.0, 2, 1.0, 0, 0.0),
    ("June", 30, "camp 10", "Medium", "b1", "p1", 600, 12.0, 10, 8.0, 4, 150.0),
]


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    rows = [r + (T0,) for r in GOLDEN]
    spark.createDataFrame(rows, AD_ROW_SCHEMA).coalesce(1).write.parquet(
        str(folder / "ad_performance.parquet")
    )
    return str(folder)


def _map(df, key, value):
    return {tuple(r[k] for k in key) if isinstance(key, tuple) else r[key]: r[value] for r in df.collect()}


def test_row_ratios(spark, golden_dir):
    got = [r["romi"] for r in R.row_cost_per_conversion_job(spark, golden_dir).collect()]
    assert sorted(got) == sorted([5, 0, 1, 9, 0.5, 4, 0, 3])


def test_cost_matrix_gaps_and_totals(spark, golden_dir):
    matrix = R.daily_cost_matrix_job(spark, golden_dir)
    assert matrix.columns == ["date", "costs", "total"]
    rows = {r["date"]: (r["date"], *(c["cost"] for c in r["costs"]), r["total"]) for r in matrix.collect()}
    assert [c["campaign"] for c in matrix.first()["costs"]] == ["camp 1", "camp 2", "camp 10"]
    assert len(rows) == 91
    d = dt.date
    assert tuple(rows[d(2024, 4, 1)])[1:] == (16.0, 4.0, None, 20.0)
    assert tuple(rows[d(2024, 4, 2)])[1:] == (9.0, None, None, 9.0)
    assert tuple(rows[d(2024, 4, 4)])[1:] == (None, 8.0, 3.0, 11.0)
    assert tuple(rows[d(2024, 5, 1)])[1:] == (5.0, None, None, 5.0)
    assert tuple(rows[d(2024, 6, 30)])[1:] == (None, None, 12.0, 12.0)
    assert tuple(rows[d(2024, 5, 20)])[1:] == (None, None, None, 0.0)


def test_three_monthly_figures(spark, golden_dir):
    rows_mean = _map(R.monthly_campaign_mean_ratio_job(spark, golden_dir), ("month", "campaign_number"), "romi")
    usage = R.monthly_usage_report_job(spark, golden_dir).collect()
    usage = {(r["month"], r["campaign_number"]): (r["usage_count"], r["avg_romi"]) for r in usage}
    assert rows_mean[("April", "camp 1")] == pytest.approx(14 / 3)
    assert usage[("April", "camp 1")] == (3, pytest.approx(5.75))
    assert rows_mean[("April", "camp 2")] == pytest.approx(2.5) and usage[("April", "camp 2")] == (2, 2.5)
    assert usage[("April", "camp 10")] == (1, 0.5) and usage[("May", "camp 1")] == (1, 0.0)
    assert usage[("June", "camp 10")] == (1, 3.0)
    pooled = _map(R.monthly_pooled_ratio_job(spark, golden_dir), "month", "romi")
    assert pooled == {"April": pytest.approx(40 / 15), "May": 0.0, "June": 3.0}


def test_points_engagement_and_ranking(spark, golden_dir):
    points = sorted(map(tuple, R.placement_ratio_points_job(spark, golden_dir).collect()))
    assert len(points) == 7 and points.count(("p2", 0.0)) == 2
    conv = _map(R.engagement_conversions_report_job(spark, golden_dir), ("user_engagement", "campaign_number"), "conversions")
    assert conv == {("High", "camp 1"): 3, ("High", "camp 2"): 4, ("Low", "camp 1"): 0, ("Medium", "camp 10"): 10}
    ranked = [(r["campaign_number"], r["romi"], r["position"]) for r in R.above_threshold_ranking_job(spark, golden_dir).orderBy("position").collect()]
    assert ranked == [("camp 1", 7.0, 1), ("camp 2", 4.0, 2), ("camp 10", 3.0, 3)]
    with pytest.raises(ValueError):
        R.engagement_conversions_report_job(spark, golden_dir, campaigns=[])


def test_selection_never_changes_total(spark, golden_dir):
    full = R.cost_and_ratio_report_job(spark, golden_dir)
    cut = R.cost_and_ratio_report_job(spark, golden_dir, series=["camp 10", "Total"])
    assert {r["series"] for r in cut.collect()} == {"camp 10", "Total"}
    key = ["date", "series", "metric"]
    assert cut.join(full, key, "left_anti").count() == 0
    joined = cut.alias("a").join(full.alias("b"), key)
    assert joined.where(~F.col("a.value").eqNullSafe(F.col("b.value"))).count() == 0
    with pytest.raises(ValueError):
        R.cost_and_ratio_report_job(spark, golden_dir, series=[])


def test_rollup_subtotals_add_up(spark, golden_dir):
    rows = B.engagement_campaign_rollup_job(spark, golden_dir).collect()
    pairs = [r for r in rows if r["level"] == "pair"]
    total = [r for r in rows if r["level"] == "all"][0]
    assert total["conversions"] == sum(r["conversions"] for r in pairs) == 17


def ts(h, m=0, s=0):
    return dt.datetime(2024, 5, 15, h, m, s, tzinfo=UTC)


@pytest.fixture(scope="module")
def session_case(spark):
    # Made-up session store for the test: s1 issued 10:00, s2 10:30, and a
    # session with an unknown expiry; s2 logs out at 10:45.
    sessions = spark.createDataFrame(
        [("s1", 1, ts(10), ts(11)), ("s2", 1, ts(10, 30), ts(11, 30)), ("s3", 2, ts(9), None)],
        "session_id string, user_id bigint, created_at timestamp, expires_at timestamp",
    )
    logouts = spark.createDataFrame([("s2", ts(10, 45)), ("s2", ts(10, 45))], "session_id string, ts timestamp")
    return sessions, logouts


def test_request_validity_boundaries(spark, session_case):
    sessions, logouts = session_case
    probes = [
        (1, "s1", ts(10), True), (2, "s1", ts(10, 59, 59), True), (3, "s1", ts(9, 59, 59), False),
        (4, "s1", ts(11), False), (5, None, ts(10, 5), False), (6, "zz", ts(10, 5), False),
        (7, "s2", ts(10, 44, 59), True), (8, "s2", ts(10, 45), False), (9, "s3", ts(10), False),
    ]
    requests = spark.createDataFrame(
        [(i, sid, "login", t) for i, sid, t, _ in probes],
        "request_id bigint, session_id string, page string, ts timestamp",
    )
    got = _map(S.mark_requests(requests, sessions, logouts), "request_id", "is_valid")
    assert got == {i: want for i, _, _, want in probes}


def test_purge_revoke_boundaries(spark, session_case):
    sessions, logouts = session_case
    def ids(df):
        return sorted(r["session_id"] for r in df.collect())

    assert ids(S.purge_sessions(sessions, ts(11))) == ["s1", "s2", "s3"]
    assert ids(S.purge_sessions(sessions, ts(11, 0, 1))) == ["s2", "s3"]
    assert ids(S.revoke_sessions(sessions, logouts, ts(10, 45))) == ["s1", "s3"]
    assert ids(S.revoke_sessions(sessions, logouts, ts(10, 44))) == ["s1", "s2", "s3"]
    assert ids(S.live_sessions(sessions, logouts, ts(10, 50))) == ["s1"]


def test_account_keyed_validity_with_overlaps(spark):
    # Made-up account log for the test: two overlapping logins, a logout,
    # and requests around each boundary.
    logins = spark.createDataFrame([(7, ts(10)), (7, ts(10, 30)), (8, ts(12))], "user_id bigint, ts timestamp")
    logouts = spark.createDataFrame([(7, ts(11, 10)), (8, ts(12))], "user_id bigint, ts timestamp")
    probes = [
        (1, 7, ts(10, 59), True), (2, 7, ts(11, 5), True), (3, 7, ts(11, 10), False),
        (4, 7, ts(9, 59), False), (5, 8, ts(12, 30), False), (6, None, ts(10, 30), False),
        (7, 7, None, False), (8, 7, ts(10, 30), True), (8, 7, ts(10, 30), True),
    ]
    requests = spark.createDataFrame([p[:3] for p in probes], "event_id bigint, user_id bigint, ts timestamp")
    got = S.mark_requests_by_account(requests, logins, logouts).collect()
    assert len(got) == len(probes)
    assert sorted((r["event_id"], r["is_valid"]) for r in got) == sorted((p[0], p[3]) for p in probes)
