"""Grouped measures of the ad rows.

Every aggregate here is decomposable (sums, counts, min/max), so Spark
computes a partial aggregate in each map task before the shuffle: a hot
campaign or day costs one partial row per task, not a third of the data
in one reducer. Means are carried as (sum, count) pairs wherever a later
level needs them, so figures can be rolled up again exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.dates import month_name
from adlens.functions.ratio import guarded_ratio


def sum0_double(col: str) -> Column:
    """Sum of the non-null values as DOUBLE, 0 when there are none."""
    return F.coalesce(F.sum(F.col(col).cast("double")), F.lit(0.0))


def sum0_long(col: str) -> Column:
    """Sum of the non-null values as BIGINT, 0 when there are none."""
    return F.coalesce(F.sum(F.col(col).cast("bigint")), F.lit(0).cast("bigint"))


def mean_of(sum_col: Column, count_col: Column) -> Column:
    """A mean rebuilt from its sum and count; NULL over nothing."""
    return F.when(count_col > 0, sum_col / count_col)


def daily_summary(rows: DataFrame) -> DataFrame:
    """One compact row per (date, campaign_number), null campaign kept.

    ``rows`` carries ``date`` and ``romi``. Undated rows are left out. The
    columns are enough to rebuild every daily and monthly cost figure:
    row count, sums of cost, conversions and ratio, and the count of known
    ratios.
    """
    return (
        rows.where(F.col("date").isNotNull())
        .groupBy("date", "campaign_number")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            sum0_double("cost").alias("cost_sum"),
            sum0_long("post_click_conversions").alias("conversions_sum"),
            sum0_double("romi").alias("romi_sum"),
            F.count("romi").alias("romi_count"),
        )
        .select(
            "date",
            month_name("date").alias("month"),
            "campaign_number",
            "rows",
            "cost_sum",
            "conversions_sum",
            "romi_sum",
            "romi_count",
        )
    )


def daily_campaign_cost(summary: DataFrame) -> DataFrame:
    """Cost per (date, campaign) on days the campaign has rows."""
    return summary.where(F.col("campaign_number").isNotNull()).select(
        "date", "campaign_number", F.col("cost_sum").alias("cost")
    )


def daily_total(summary: DataFrame) -> DataFrame:
    """Cost per date over every row, rows without a campaign included."""
    return summary.groupBy("date").agg(F.sum("cost_sum").alias("total"))


def daily_usage(summary: DataFrame) -> DataFrame:
    """Rows and mean row ratio per (date, campaign)."""
    return summary.where(F.col("campaign_number").isNotNull()).select(
        "date",
        "month",
        "campaign_number",
        F.col("rows").alias("usage_count"),
        mean_of(F.col("romi_sum"), F.col("romi_count")).alias("avg_romi"),
    )


def monthly_usage(daily: DataFrame) -> DataFrame:
    """Second level over ``daily_usage``: summed rows and the unweighted
    mean of the daily means (days with no known ratio skipped)."""
    return daily.groupBy("month", "campaign_number").agg(
        F.sum("usage_count").alias("usage_count"),
        F.avg("avg_romi").alias("avg_romi"),
    )


def monthly_three_ways(summary: DataFrame) -> DataFrame:
    """Per (month of date, campaign): mean of rows, ratio of sums and mean
    of daily means, all rebuilt from the daily summary."""
    return (
        summary.where(F.col("campaign_number").isNotNull())
        .withColumn("day_mean", mean_of(F.col("romi_sum"), F.col("romi_count")))
        .groupBy("month", "campaign_number")
        .agg(
            F.sum("romi_sum").alias("_rs"),
            F.sum("romi_count").alias("_rc"),
            F.sum("cost_sum").alias("_cost"),
            F.sum("conversions_sum").alias("_conv"),
            F.avg("day_mean").alias("mean_of_daily_means"),
        )
        .select(
            "month",
            "campaign_number",
            mean_of(F.col("_rs"), F.col("_rc")).alias("mean_of_rows"),
            guarded_ratio("_cost", "_conv").alias("ratio_of_sums"),
            "mean_of_daily_means",
        )
    )


def monthly_mean_ratio(rows: DataFrame) -> DataFrame:
    """Mean row ratio and row count per raw month text and campaign."""
    return (
        rows.where(F.col("month").isNotNull() & F.col("campaign_number").isNotNull())
        .groupBy("month", "campaign_number")
        .agg(F.avg("romi").alias("romi"), F.count(F.lit(1)).alias("rows"))
    )


def monthly_pooled_ratio(rows: DataFrame) -> DataFrame:
    """Per raw month text over all campaigns: cost, conversions and their
    guarded ratio (spend without conversions stays in the numerator)."""
    return (
        rows.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            sum0_double("cost").alias("cost"),
            sum0_long("post_click_conversions").alias("conversions"),
        )
        .withColumn("romi", guarded_ratio("cost", "conversions"))
    )


def engagement_conversions(rows: DataFrame) -> DataFrame:
    """Conversions per observed (user_engagement, campaign_number) pair."""
    return (
        rows.where(
            F.col("user_engagement").isNotNull() & F.col("campaign_number").isNotNull()
        )
        .groupBy("user_engagement", "campaign_number")
        .agg(sum0_long("post_click_conversions").alias("conversions"))
    )


def mean_above_threshold(rows: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Mean ratio per campaign over rows whose ratio exceeds ``threshold``.

    The filter runs before grouping (a WHERE, not a HAVING), so a campaign
    without such rows is absent."""
    return (
        rows.where((F.col("romi") > F.lit(threshold)) & F.col("campaign_number").isNotNull())
        .groupBy("campaign_number")
        .agg(F.avg("romi").alias("romi"))
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct non-null values of ``col``."""
    return df.select(col).where(F.col(col).isNotNull()).distinct()
