"""Post-click conversions worked out from raw clicks and transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.times import MICROS_PER_DAY, epoch_day, ntz_as_utc
from adlens.sources.tables import read_table

DEFAULT_WINDOW = dt.timedelta(days=30)
#: Campaigns that the users of the event log are dealt to by their id.
CAMPAIGNS = 20


def latest_clicks(events: DataFrame) -> DataFrame:
    """``events`` (user_id, at_us, is_click, ...) with ``click_us``, the same
    user's latest click at or before each.

    Rows are ordered within one user's day, so that a user with very many
    events is not one task; the latest click of the days before comes from a
    table of one row per user and day with clicks.
    """
    dated = events.withColumn("day", F.floor(F.col("at_us") / MICROS_PER_DAY).cast("int"))
    click = F.when(F.col("is_click"), F.col("at_us"))
    days = dated.groupBy("user_id", "day").agg(F.max(click).alias("last_us"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("user_id", "day", F.max("last_us").over(earlier).alias("before_us"))
    # The default frame takes in events of the same instant.
    same_day = F.max(click).over(Window.partitionBy("user_id", "day").orderBy("at_us"))
    return (
        dated.withColumn("today_us", same_day)
        .join(before, ["user_id", "day"])
        .withColumn("click_us", F.coalesce("today_us", "before_us"))
        .drop("day", "today_us", "before_us")
    )


def post_click_attribution(events: DataFrame, window: dt.timedelta = DEFAULT_WINDOW) -> DataFrame:
    """Per UTC date of click and campaign: clicks, and the number and value of
    the transactions that belong to them.

    A transaction belongs to the same user's latest click at or before it, if
    that is at most ``window`` older. Events without a user or time are left
    out; repeated ones count each time; a missing value counts as 0.
    """
    rows = events.where(F.col("event_type").isin("click", "purchase") & F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", F.unix_micros("ts").alias("at_us"), (F.col("event_type") == "click").alias("is_click"),
        F.coalesce(F.nanvl("value", F.lit(0.0)), F.lit(0.0)).alias("value"),
    )
    longest = window // dt.timedelta(microseconds=1)
    # A click's own latest click is of its own instant, so clicks and transactions count on the same date.
    owned = latest_clicks(rows).where(F.col("at_us") - F.col("click_us") <= longest)
    bought = ~F.col("is_click")
    return owned.groupBy(
        F.date_from_unix_date(epoch_day(F.timestamp_micros("click_us"))).alias("date"),
        F.concat(F.lit("camp "), F.pmod("user_id", F.lit(CAMPAIGNS)) + 1).alias("campaign_number"),
    ).agg(
        F.count_if("is_click").alias("clicks"),
        F.count_if(bought).alias("post_click_conversions"),
        F.sum(F.when(bought, F.col("value")).otherwise(0.0)).alias("post_click_sales_amount"),
    )


def post_click_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks with their conversions and sales per day and campaign, from the event log."""
    events = read_table(spark, tables_dir, "events")
    return post_click_attribution(events.select("event_type", "user_id", ntz_as_utc("ts").alias("ts"), "value"))


#: Each transaction joined to the latest click before it.
POST_CLICK_ATTRIBUTION_SQL = """
WITH e AS (
  SELECT event_type, user_id, ts, 'camp ' || (((user_id % 20) + 20) % 20 + 1) AS campaign_number,
    CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE value END AS value
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), c AS (SELECT * FROM e WHERE event_type = 'click'),
p AS (
  SELECT CAST(k.ts AS DATE) AS date, b.campaign_number, count(*) AS n, sum(b.value) AS amount
  FROM (SELECT * FROM e WHERE event_type = 'purchase') b
  ASOF JOIN (SELECT DISTINCT user_id, ts FROM c) k ON b.user_id = k.user_id AND b.ts >= k.ts
  WHERE b.ts - k.ts <= INTERVAL 720 HOURS
  GROUP BY ALL
), d AS (SELECT CAST(ts AS DATE) AS date, campaign_number, count(*) AS clicks FROM c GROUP BY ALL)
SELECT d.date, d.campaign_number, d.clicks, coalesce(p.n, 0) AS post_click_conversions,
  coalesce(p.amount, 0.0) AS post_click_sales_amount
FROM d LEFT JOIN p ON p.date = d.date AND p.campaign_number = d.campaign_number
"""
