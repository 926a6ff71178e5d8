"""Post-click attribution: against reference SQL and hand-worked events."""

from __future__ import annotations

import datetime as dt

import pytest

from adlens.plans import attribution as A
from tests.oracle import assert_same, duck

EVENTS = "event_type string, user_id long, ts timestamp, value double"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(A.post_click_attribution_job(spark, tables), duck(tables), A.POST_CLICK_ATTRIBUTION_SQL)


def test_which_click_a_transaction_belongs_to(spark):
    def at(day, hour=0, second=0):
        return dt.datetime(2024, 4, day, hour, 0, second, tzinfo=dt.timezone.utc)

    events = [
        ("purchase", 1, at(1), 100.0),  # Before any click.
        ("click", 1, at(1, 5), None), ("click", 1, at(3), 7.0), ("click", 1, at(3), 7.0),
        ("purchase", 1, at(1, 5), 1.0), ("purchase", 1, at(2, 23), 2.0),  # The same instant; the next day.
        ("purchase", 1, at(3), float("nan")), ("purchase", 1, at(5), 4.0), ("purchase", 1, at(5, 0, 1), 8.0),  # The last is too late.
        ("click", -1, at(9), None), ("purchase", 2, at(9), 5.0), ("view", 1, at(1, 4), 9.0),
        ("click", None, at(1), None), ("purchase", 1, None, 3.0),
    ]
    got = A.post_click_attribution(spark.createDataFrame(events, EVENTS), dt.timedelta(days=2)).collect()
    assert sorted(map(tuple, got)) == [
        (dt.date(2024, 4, 1), "camp 2", 1, 2, 3.0),
        (dt.date(2024, 4, 3), "camp 2", 2, 2, 4.0),
        (dt.date(2024, 4, 9), "camp 20", 1, 0, 0.0),
    ]
