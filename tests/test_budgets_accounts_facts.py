"""Budgets, accounts, the fact table and ratio drivers: against reference
SQL, hand-worked rows, and the laws their results obey."""

from __future__ import annotations

import datetime as dt

import pytest

from adlens.plans import accounts, budgets, facts
from adlens.streaming import jobs as stream_jobs
from tests.oracle import assert_same, duck

CASES = [
    (budgets.campaign_pacing_job, budgets.CAMPAIGN_PACING_SQL),
    (stream_jobs.budget_overspend_stream_job, budgets.BUDGET_EXHAUSTION_SQL),
    (accounts.account_weekly_retention_job, accounts.ACCOUNT_WEEKLY_RETENTION_SQL),
    (accounts.deleted_account_purge_job, accounts.DELETED_ACCOUNT_PURGE_SQL),
    (facts.conformed_ad_facts_job, facts.CONFORMED_AD_FACTS_SQL),
    (facts.monthly_ratio_drivers_job, facts.MONTHLY_RATIO_DRIVERS_SQL),
]
LINE = "campaign_number string, start_date date, end_date date, budget double"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


def _day(n: int) -> dt.date:
    return dt.date(2024, 4, n)


def test_pacing_of_a_budget_with_a_break(spark):
    lines = spark.createDataFrame(
        [("a", _day(2), _day(3), 20.0), ("a", _day(5), _day(9), 50.0), ("b", _day(4), _day(2), 9.0), ("c", _day(1), _day(2), None)], LINE
    )
    rows = spark.createDataFrame(
        [("a", _day(1), 99.0), ("a", _day(2), 10.0), ("a", _day(4), 15.0), ("b", _day(5), 1.0)],
        "campaign_number string, date date, cost double",
    )
    got = [tuple(r) for r in budgets.campaign_pacing(rows, lines).orderBy("date").collect()]
    assert got == [
        ("a", _day(2), 10.0, 10.0, "on_plan"),
        ("a", _day(3), 20.0, 10.0, "behind"),
        ("a", _day(4), 20.0, 25.0, "ahead"),
        ("a", _day(5), 30.0, 25.0, "behind"),
    ]


def test_exhausted_budget_stays_exhausted(spark):
    lines = spark.createDataFrame([("a", _day(1), _day(9), 10.0), ("b", _day(1), _day(9), 5.0)], LINE)
    costs = spark.createDataFrame(
        [("a", _day(1), _day(2), 6.0), ("a", _day(1), _day(4), 4.0), ("a", _day(2), _day(5), -3.0), ("a", _day(20), _day(2), 50.0)],
        "campaign_number string, date date, received_on date, cost double",
    )
    got = {tuple(r) for r in budgets.budget_exhaustion(costs, lines).collect()}
    assert got == {("a", 10.0, 7.0, _day(4)), ("b", 5.0, 0.0, None)}


def test_forecast_repeats_the_weekly_pattern(spark):
    def cost(day: dt.date) -> float:
        return 1.0 + day.weekday()

    first = dt.date(2024, 4, 1)
    past = [first + dt.timedelta(i) for i in range(35)]
    rows = spark.createDataFrame([("a", d, cost(d)) for d in past], "campaign_number string, date date, cost double")
    lines = spark.createDataFrame([("a", first, first + dt.timedelta(99), 150.0)], LINE)
    got = budgets.cost_forecast(rows, lines, days=7).orderBy("date").collect()
    assert [r["date"] for r in got] == [past[-1] + dt.timedelta(i) for i in range(1, 8)]
    assert [r["forecast_cost"] for r in got] == pytest.approx([cost(r["date"]) for r in got])
    assert [r["budget_left"] for r in got] == pytest.approx([9.0, 7.0, 4.0, 0.0, -5.0, -11.0, -18.0])


def test_contributions_add_up_to_the_change(spark, small_dir):
    got = facts.monthly_ratio_drivers_job(spark, small_dir).toPandas()
    assert len(got)
    for _, month in got.groupby("month"):
        change = month["cost"].sum() / month["conversions"].sum() - month["previous_cost"].sum() / month["previous_conversions"].sum()
        assert month["contribution"].sum() == pytest.approx(change)


def test_second_purge_removes_nothing(spark, small_dir, tmp_path):
    first = str(tmp_path / "first")
    assert all(r["removed"] > 0 for r in accounts.deleted_account_purge_job(spark, small_dir, first).collect()[:2])
    users = spark.read.parquet(f"{small_dir}/app_users.parquet")
    users.write.parquet(f"{first}/app_users.parquet")
    again = accounts.deleted_account_purge_job(spark, first, str(tmp_path / "second")).collect()
    assert len(again) == 4 and all(r["removed"] == 0 for r in again)
