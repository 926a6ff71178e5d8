"""Small operators on made-up rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from adlens.operators.reshape import attach_total, pivot_wide

D = dt.date


def test_pivot_and_total(spark):
    long = spark.createDataFrame([(D(2024, 4, 1), "x", 1.0), (D(2024, 4, 2), "y", 2.0)], "date date, k string, v double")
    totals = spark.createDataFrame([(D(2024, 4, 1), 1.0), (D(2024, 4, 2), 2.0)], "date date, t double")
    wide = attach_total(pivot_wide(long, "date", "k", "v", ["y", "x"]), totals).orderBy("date")
    assert wide.columns == ["date", "y", "x", "Total"]
    assert [tuple(r)[1:] for r in wide.collect()] == [(None, 1.0, 1.0), (2.0, None, 2.0)]
    assert len(pivot_wide(long, "date", "k", "v", [str(i) for i in range(1001)]).columns) == 1002
    assert wide.where(F.col("Total").isNull()).count() == 0
