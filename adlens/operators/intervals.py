"""Sweeps over session intervals: peak overlap and live counts per hour.

Both are prefix sums over +1/-1 events. A prefix sum needs an order, so
the work is split in two levels: events are ordered only inside small
(account, day) or hour groups, and the per-group totals are then chained
in a second, much smaller window. A busy account's sessions are spread
over its days instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.times import hour_ceil, hour_floor


def peak_concurrency(
    sessions: DataFrame, key: str = "user_id", bucket: dt.timedelta = dt.timedelta(days=1)
) -> DataFrame:
    """Per ``key``: number of sessions and the most whose half-open
    intervals [created_at, expires_at) share one instant. Sessions with no
    expiry, or one not after their creation, count in ``sessions`` but never overlap; touching intervals do
    not overlap (ends sort before starts at the same instant).

    Events are ordered within (key, time bucket) windows and the bucket
    totals are chained per key afterwards; a narrower ``bucket`` spreads a
    busy key over more, smaller window partitions."""
    counts = sessions.groupBy(key).agg(F.count(F.lit(1)).alias("sessions"))
    bounded = sessions.where(F.col("expires_at") > F.col("created_at"))
    events = bounded.select(
        key, F.col("created_at").alias("at"), F.lit(1).alias("delta")
    ).unionByName(bounded.select(key, F.col("expires_at").alias("at"), F.lit(-1).alias("delta")))
    width = int(bucket / dt.timedelta(microseconds=1))
    micros = F.unix_micros(F.col("at"))
    events = events.withColumn("day", ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("bigint"))
    in_day = (
        Window.partitionBy(key, "day")
        .orderBy("at", "delta")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    per_day = (
        events.withColumn("running", F.sum("delta").over(in_day))
        .groupBy(key, "day")
        .agg(F.max("running").alias("local_peak"), F.sum("delta").alias("net"))
    )
    before = (
        Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    )
    peaks = (
        per_day.withColumn("offset", F.coalesce(F.sum("net").over(before), F.lit(0)))
        .groupBy(key)
        .agg(F.max(F.col("offset") + F.col("local_peak")).alias("peak"))
    )
    return counts.join(peaks, key, "left").select(
        key,
        "sessions",
        F.greatest(F.coalesce("peak", F.lit(0)), F.lit(0)).cast("bigint").alias("peak_concurrent"),
    )


def hourly_live(spark: SparkSession, sessions: DataFrame) -> DataFrame:
    """Live sessions (created_at <= hour_start < expires_at) at every UTC
    hour start from the hour of the earliest creation to the hour of the
    latest expiry. Sessions without an expiry are ignored; those that expire
    before they begin are never live.

    Each session adds +1 at the first hour start at or after its creation
    and -1 at the first at or after its expiry; the per-hour sums are then
    accumulated over the hour calendar, whose length is the span in hours,
    not the number of sessions.
    """
    bounded = sessions.where(F.col("expires_at").isNotNull() & F.col("created_at").isNotNull())
    bounds = bounded.agg(
        F.min(hour_floor("created_at")).alias("_lo"), F.max(hour_floor("expires_at")).alias("_hi")
    )
    grid = bounds.select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    lived = bounded.where(F.col("expires_at") > F.col("created_at"))
    deltas = (
        lived.select(hour_ceil("created_at").alias("hour_start"), F.lit(1).alias("delta"))
        .unionByName(lived.select(hour_ceil("expires_at").alias("hour_start"), F.lit(-1).alias("delta")))
        .groupBy("hour_start")
        .agg(F.sum("delta").alias("delta"))
    )
    # The grid (generated from a one-row aggregate, no driver round trip)
    # has one row per hour of the span; its running sum is a small
    # single-partition window.
    running = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        grid.join(deltas, "hour_start", "left")
        .withColumn("delta", F.coalesce("delta", F.lit(0)))
        .select("hour_start", F.sum("delta").over(running).cast("bigint").alias("live_sessions"))
    )
