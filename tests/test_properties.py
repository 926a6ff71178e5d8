"""Properties of the daily figures on generated ad rows (with nulls, NaN,
unknown months, impossible days and repeats)."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.operators import aggregates as agg
from adlens.operators.derive import with_date_and_romi
from adlens.schema import AD_ROW_SCHEMA
from adlens.sources.tables import normalise_ad_rows

T0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

row = st.tuples(
    st.sampled_from(["April", "May", "June", "July", "april", None]),
    st.one_of(st.none(), st.integers(0, 32)),
    st.sampled_from(["camp 1", "camp 2", "camp 10", " camp 1", "brand"]),
    st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 100, allow_nan=False)),
    st.one_of(st.none(), st.integers(-1, 9)),
)


def frame(spark, rows):
    full = [
        (m, d, c, "High", "b", "p", 10, cost, 1, 1.0, conv, 1.0, T0)
        for m, d, c, cost, conv in rows
    ]
    return normalise_ad_rows(spark.createDataFrame(full, AD_ROW_SCHEMA))


@settings(max_examples=8, deadline=None)
@given(st.lists(row, min_size=1, max_size=40), st.integers(1, 7))
def test_repartitioning_changes_no_aggregate(spark, rows, parts):
    df = frame(spark, rows)

    def usage(d):
        out = agg.monthly_usage(agg.daily_usage(agg.daily_summary(with_date_and_romi(d))))
        return {(r[0], r[1]): (r[2], r[3]) for r in out.collect()}

    a, b = usage(df), usage(df.repartition(parts))
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0]
        if a[k][1] is None:
            assert b[k][1] is None
        else:
            assert abs(a[k][1] - b[k][1]) <= 1e-9 * max(1.0, abs(a[k][1]))
