"""The skew-splitting granularity changes the plan, never the answer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adlens.functions.times import ntz_as_utc
from adlens.operators import intervals
from adlens.operators import sessions as S
from adlens.sources.tables import read_table
from tests.oracle import spark_rows


def _events(spark, folder):
    ev = spark.read.parquet(f"{folder}/events.parquet").select(
        "event_id", "user_id", ntz_as_utc("ts").alias("ts"), "event_type"
    )
    logins = ev.where(F.col("event_type") == "signup").select("user_id", "ts")
    logouts = ev.where(F.col("event_type") == "error").select("user_id", "ts")
    requests = ev.where(
        F.col("event_type").isNull() | ~F.col("event_type").isin("signup", "error")
    ).select("event_id", "user_id", "ts")
    return requests, logins, logouts


def test_account_validity_same_for_any_slicing(spark, odd_dir):
    requests, logins, logouts = _events(spark, odd_dir)
    base = spark_rows(S.mark_requests_by_account(requests, logins, logouts))
    for slices in (3, 12):
        assert spark_rows(S.mark_requests_by_account(requests, logins, logouts, slices=slices)) == base


def test_peak_same_for_any_bucket(spark, odd_dir):
    sessions = read_table(spark, odd_dir, "auth_sessions")
    base = spark_rows(intervals.peak_concurrency(sessions))
    for width in (dt.timedelta(minutes=20), dt.timedelta(days=7)):
        assert spark_rows(intervals.peak_concurrency(sessions, bucket=width)) == base
