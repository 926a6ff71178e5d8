"""Column functions on edge cases, and properties against a plain-Python
model of the same rules."""

from __future__ import annotations

import calendar
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.functions import (
    MONTH_NAMES,
    date_from_parts,
    guarded_ratio,
    label_number,
    month_anchor,
    month_name,
    nan_to_null,
    utc_date,
)


def model_date(month, day, year=2024):
    if month not in MONTH_NAMES or day is None:
        return None
    m = MONTH_NAMES.index(month) + 1
    if not 1 <= day <= calendar.monthrange(year, m)[1]:
        return None
    return dt.date(year, m, day)


def model_ratio(cost, conv):
    if conv is not None and conv > 0:
        return None if cost is None else cost / conv
    return 0.0


def test_dates_edge_cases(spark):
    cases = [
        ("April", 30), ("April", 31), ("February", 29), ("February", 30), ("april", 1),
        ("Apr", 1), (None, 1), ("May", None), ("June", 0), ("July", 1), (" May", 2), ("December", 31),
    ]
    df = spark.createDataFrame(cases, "month string, day int")
    got = [r[0] for r in df.select(date_from_parts("month", "day")).collect()]
    assert got == [model_date(m, d) for m, d in cases]


def test_month_name_and_anchor(spark):
    df = spark.createDataFrame([(dt.date(2024, 4, 30),), (dt.date(2024, 12, 1),)], "d date")
    got = df.select(month_name("d"), month_anchor("d")).collect()
    assert [tuple(r) for r in got] == [("April", dt.date(2024, 4, 15)), ("December", dt.date(2024, 12, 15))]


def test_label_numbers(spark):
    # Made-up labels for the test, including odd spacing and case.
    labels = ["camp 12", " camp 12", "Camp 12", "camp  12", "brand", "retargeting", "camp x", "camp -3",
              "camp 12 extra", "", "camp\t7", None, "camp 99999999999999999999"]
    want = [12, 12, 12, 12, None, None, None, -3, 12, None, 7, None, None]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    assert [r[0] for r in df.select(label_number("label")).collect()] == want


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 1, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 5, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


costs = st.one_of(st.none(), st.just(float("nan")), st.floats(-50, 500, allow_nan=False, allow_infinity=False))
convs = st.one_of(st.none(), st.integers(-3, 20))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(costs, convs), min_size=1, max_size=30))
def test_guarded_ratio_matches_model(spark, rows):
    df = spark.createDataFrame(rows, "cost double, conv bigint")
    got = [r[0] for r in df.select(guarded_ratio(nan_to_null("cost"), "conv")).collect()]
    for (cost, conv), g in zip(rows, got):
        want = model_ratio(None if cost != cost else cost, conv)
        assert (g is None and want is None) or abs(g - want) <= 1e-9 * max(1, abs(want))


def test_nan_is_null_for_thresholds(spark):
    df = spark.createDataFrame([(float("nan"),), (2.0,), (None,)], "x double")
    assert df.where(nan_to_null("x") > 1).count() == 1
    assert df.where(F.col("x") > 1).count() == 2
