"""Breakdowns of the ad rows by dimension: rollups, cube, rankings,
running totals and a ratio histogram.

Multi-level totals use Spark's grouping sets (``rollup``/``cube``), which
copy each row once per level. The ad rows are therefore summed per finest
group first, and only those sums are copied; ``grouping_id`` tells a
rolled-up total apart from a NULL dimension value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.dates import DEFAULT_YEAR
from adlens.functions.ratio import guarded_ratio
from adlens.operators import aggregates as agg
from adlens.operators.calendar import per_key_calendar, span
from adlens.operators.derive import with_date_and_romi, with_romi
from adlens.operators.ordering import top_k
from adlens.plans.ad_reports import summary_of
from adlens.plans.duck_sql import AD_ROWS_CTE
from adlens.sources.tables import ad_rows


def engagement_campaign_rollup(rows: DataFrame) -> DataFrame:
    """Conversions and rows per (engagement, campaign) pair, per engagement
    and overall, in one grouping-sets aggregation."""
    level = (
        F.when(F.grouping_id() == 0, F.lit("pair"))
        .when(F.grouping_id() == 1, F.lit("engagement"))
        .otherwise(F.lit("all"))
    )
    pairs = (
        rows.where(
            F.col("user_engagement").isNotNull() & F.col("campaign_number").isNotNull()
        )
        .groupBy("user_engagement", "campaign_number")
        .agg(agg.sum0_long("post_click_conversions").alias("conversions"), F.count(F.lit(1)).alias("rows"))
    )
    return (
        pairs.rollup("user_engagement", "campaign_number")
        .agg(F.sum("conversions").alias("conversions"), F.sum("rows").alias("rows"), level.alias("level"))
        .select("level", "user_engagement", "campaign_number", "conversions", "rows")
    )


def engagement_campaign_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversions by engagement and campaign with engagement subtotals and
    a grand total."""
    return engagement_campaign_rollup(ad_rows(spark, tables_dir))


ENGAGEMENT_CAMPAIGN_ROLLUP_SQL = AD_ROWS_CTE + """
SELECT CASE grouping(user_engagement, campaign_number) WHEN 0 THEN 'pair'
            WHEN 1 THEN 'engagement' ELSE 'all' END AS level,
  user_engagement, campaign_number,
  CAST(coalesce(sum(post_click_conversions), 0) AS BIGINT) AS conversions,
  count(*) AS rows
FROM ad_rows WHERE user_engagement IS NOT NULL AND campaign_number IS NOT NULL
GROUP BY ROLLUP (user_engagement, campaign_number)
"""

CUBE_MEASURES_LONG = ["displays", "clicks", "post_click_conversions"]
CUBE_MEASURES_DOUBLE = ["cost", "revenue", "post_click_sales_amount"]


def measure_cube(rows: DataFrame) -> DataFrame:
    """Every measure summed over all eight subsets of campaign, engagement
    and banner. ``grouping_id`` is the bit mask of the dimensions rolled
    up (campaign 4, engagement 2, banner 1)."""
    sums = [agg.sum0_long(c).alias(c) for c in CUBE_MEASURES_LONG] + [
        agg.sum0_double(c).alias(c) for c in CUBE_MEASURES_DOUBLE
    ]
    dimensions = ["campaign_number", "user_engagement", "banner"]
    finest = rows.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("rows"), *sums)
    measures = ["rows", *CUBE_MEASURES_LONG, *CUBE_MEASURES_DOUBLE]
    return (
        finest.cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("grouping_id"), *[F.sum(c).alias(c) for c in measures])
        .select(
            "grouping_id", "campaign_number", "user_engagement", "banner", "rows",
            "displays", "clicks", "cost", "revenue", "post_click_conversions",
            "post_click_sales_amount",
        )
    )


def measure_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums of every delivered measure over all combinations of campaign,
    engagement and banner, with subtotals."""
    return measure_cube(ad_rows(spark, tables_dir))


MEASURE_CUBE_SQL = AD_ROWS_CTE + """
SELECT CAST(grouping(campaign_number, user_engagement, banner) AS INTEGER) AS grouping_id,
  campaign_number, user_engagement, banner, count(*) AS rows,
  CAST(coalesce(sum(displays), 0) AS BIGINT) AS displays,
  CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
  coalesce(sum(cost), 0.0) AS cost,
  coalesce(sum(revenue), 0.0) AS revenue,
  CAST(coalesce(sum(post_click_conversions), 0) AS BIGINT) AS post_click_conversions,
  coalesce(sum(post_click_sales_amount), 0.0) AS post_click_sales_amount
FROM ad_rows
GROUP BY CUBE (campaign_number, user_engagement, banner)
"""


def top_placements_by_cost(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` placements with the largest total cost (ties by placement),
    with conversions and pooled cost per conversion."""
    per_placement = (
        rows.where(F.col("placement").isNotNull())
        .groupBy("placement")
        .agg(
            agg.sum0_double("cost").alias("cost"),
            agg.sum0_long("post_click_conversions").alias("conversions"),
        )
        .withColumn("romi", guarded_ratio("cost", "conversions"))
    )
    return top_k(per_placement, "cost", "placement", k).select(
        "position", "placement", "cost", "conversions", "romi"
    )


def top_placements_by_cost_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k publisher placements with the highest total cost."""
    return top_placements_by_cost(ad_rows(spark, tables_dir), k)


TOP_PLACEMENTS_BY_COST_SQL = AD_ROWS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY cost DESC, placement) AS INTEGER) AS position,
  placement, cost, conversions,
  CASE WHEN conversions > 0 THEN cost / conversions ELSE 0.0 END AS romi
FROM (
  SELECT placement, coalesce(sum(cost), 0.0) AS cost,
    CAST(coalesce(sum(post_click_conversions), 0) AS BIGINT) AS conversions
  FROM ad_rows WHERE placement IS NOT NULL GROUP BY 1
) p
ORDER BY cost DESC, placement LIMIT 10
"""


def campaign_monthly_rank(rows: DataFrame) -> DataFrame:
    """Campaigns ranked within each raw month by mean row ratio (largest
    first, ties by label). The window runs over the aggregated (month,
    campaign) rows, never over fact rows."""
    means = agg.monthly_mean_ratio(rows).where(F.col("romi").isNotNull())
    w = Window.partitionBy("month").orderBy(F.col("romi").desc(), F.col("campaign_number").asc())
    return means.select(
        "month", "campaign_number", "romi", F.row_number().over(w).cast("int").alias("rank")
    )


def campaign_monthly_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each month, rank campaigns by mean row cost per conversion."""
    return campaign_monthly_rank(with_romi(ad_rows(spark, tables_dir)))


CAMPAIGN_MONTHLY_RANK_SQL = AD_ROWS_CTE + """
SELECT month, campaign_number, romi,
  CAST(row_number() OVER (PARTITION BY month ORDER BY romi DESC, campaign_number) AS INTEGER)
    AS rank
FROM (
  SELECT month, campaign_number, avg(romi) AS romi FROM ad_rows
  WHERE month IS NOT NULL AND campaign_number IS NOT NULL GROUP BY 1, 2
) m WHERE romi IS NOT NULL
"""


def campaign_cumulative_cost_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Running total of each campaign's cost over the gap-free calendar,
    from its first dated row to the end of the table's span.

    The running sum is a window partitioned by campaign over the daily
    summary, so each window partition holds at most one row per day of
    the span, however many fact rows a hot campaign has."""
    summary = summary_of(spark, tables_dir, year)
    daily = summary.where(F.col("campaign_number").isNotNull()).select(
        "campaign_number", "date", F.col("cost_sum").alias("cost")
    )
    starts = daily.groupBy("campaign_number").agg(F.min("date").alias("first_date"))
    days = per_key_calendar(starts, F.col("first_date"), span(summary)[1]).drop("first_date")
    filled = days.join(daily, ["campaign_number", "date"], "left").withColumn(
        "day_cost", F.coalesce("cost", F.lit(0.0))
    )
    w = (
        Window.partitionBy("campaign_number")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return filled.select(
        "campaign_number", "date", "day_cost", F.sum("day_cost").over(w).alias("cumulative_cost")
    )


CAMPAIGN_CUMULATIVE_COST_SQL = AD_ROWS_CTE + """
, daily AS (
  SELECT campaign_number, date, coalesce(sum(cost), 0.0) AS cost FROM ad_rows
  WHERE date IS NOT NULL AND campaign_number IS NOT NULL GROUP BY 1, 2
), bounds AS (SELECT max(date) AS hi FROM ad_rows),
starts AS (SELECT campaign_number, min(date) AS lo FROM daily GROUP BY 1),
days AS (
  SELECT s.campaign_number, CAST(g.d AS DATE) AS date
  FROM starts s, bounds b, generate_series(s.lo, b.hi, INTERVAL 1 DAY) AS g(d)
)
SELECT d.campaign_number, d.date, coalesce(x.cost, 0.0) AS day_cost,
  sum(coalesce(x.cost, 0.0)) OVER (PARTITION BY d.campaign_number ORDER BY d.date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS cumulative_cost
FROM days d LEFT JOIN daily x USING (campaign_number, date)
"""

# Histogram buckets of the row ratio, in order: label and upper bound.
RATIO_BUCKETS = ["negative", "zero", "(0,1]", "(1,2]", "(2,5]", "(5,10]", "(10,inf)"]


def ratio_bucket(romi: F.Column) -> F.Column:
    """Bucket label of a ratio value (NULL stays NULL)."""
    return (
        F.when(romi < 0, F.lit("negative"))
        .when(romi == 0, F.lit("zero"))
        .when(romi <= 1, F.lit("(0,1]"))
        .when(romi <= 2, F.lit("(1,2]"))
        .when(romi <= 5, F.lit("(2,5]"))
        .when(romi <= 10, F.lit("(5,10]"))
        .when(romi > 10, F.lit("(10,inf)"))
    )


def ratio_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per campaign and ratio bucket (only buckets that occur)."""
    rows = with_romi(ad_rows(spark, tables_dir))
    return (
        rows.where(F.col("romi").isNotNull() & F.col("campaign_number").isNotNull())
        .groupBy("campaign_number", ratio_bucket(F.col("romi")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


RATIO_HISTOGRAM_SQL = AD_ROWS_CTE + """
SELECT campaign_number,
  CASE WHEN romi < 0 THEN 'negative' WHEN romi = 0 THEN 'zero' WHEN romi <= 1 THEN '(0,1]'
       WHEN romi <= 2 THEN '(1,2]' WHEN romi <= 5 THEN '(2,5]' WHEN romi <= 10 THEN '(5,10]'
       ELSE '(10,inf)' END AS bucket,
  count(*) AS rows
FROM ad_rows WHERE romi IS NOT NULL AND campaign_number IS NOT NULL GROUP BY 1, 2
"""


def _rate(num: str, den: str) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den))


def campaign_funnel(rows: DataFrame) -> DataFrame:
    """Per month of date and campaign: the delivery funnel (displays,
    clicks, conversions) with its rates, spend and revenue. Rates are NULL
    when their denominator is not positive; cost per conversion keeps the
    dashboard's guard (0 without conversions)."""
    sums = (
        rows.where(F.col("date").isNotNull() & F.col("campaign_number").isNotNull())
        .groupBy(F.col("date_month").alias("month"), "campaign_number")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            agg.sum0_long("displays").alias("displays"),
            agg.sum0_long("clicks").alias("clicks"),
            agg.sum0_long("post_click_conversions").alias("conversions"),
            agg.sum0_double("cost").alias("cost"),
            agg.sum0_double("revenue").alias("revenue"),
            agg.sum0_double("post_click_sales_amount").alias("sales_amount"),
        )
    )
    return sums.select(
        "month", "campaign_number", "rows", "displays", "clicks", "conversions", "cost", "revenue",
        "sales_amount",
        _rate("clicks", "displays").alias("click_through_rate"),
        _rate("conversions", "clicks").alias("conversion_rate"),
        _rate("cost", "clicks").alias("cost_per_click"),
        guarded_ratio("cost", "conversions").alias("romi"),
        (F.col("revenue") - F.col("cost")).alias("margin"),
    )


def campaign_funnel_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Where spend stops converting: the monthly funnel per campaign."""
    return campaign_funnel(with_date_and_romi(ad_rows(spark, tables_dir), year))


CAMPAIGN_FUNNEL_SQL = AD_ROWS_CTE + """
SELECT month, campaign_number, rows, displays, clicks, conversions, cost, revenue, sales_amount,
  CASE WHEN displays > 0 THEN clicks / displays END AS click_through_rate,
  CASE WHEN clicks > 0 THEN conversions / clicks END AS conversion_rate,
  CASE WHEN clicks > 0 THEN cost / clicks END AS cost_per_click,
  CASE WHEN conversions > 0 THEN cost / conversions ELSE 0.0 END AS romi,
  revenue - cost AS margin
FROM (
  SELECT monthname(date) AS month, campaign_number, count(*) AS rows,
    CAST(coalesce(sum(displays), 0) AS BIGINT) AS displays,
    CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
    CAST(coalesce(sum(post_click_conversions), 0) AS BIGINT) AS conversions,
    coalesce(sum(cost), 0.0) AS cost, coalesce(sum(revenue), 0.0) AS revenue,
    coalesce(sum(post_click_sales_amount), 0.0) AS sales_amount
  FROM ad_rows WHERE date IS NOT NULL AND campaign_number IS NOT NULL GROUP BY 1, 2
) f
"""


def placement_month_over_month(rows: DataFrame) -> DataFrame:
    """Per placement and month of date: cost, conversions, cost per
    conversion, and the change of cost and of cost per conversion from the
    month before, NULL where the placement has no rows in it. The window runs per placement
    over at most one row per month."""
    monthly = (
        rows.where(F.col("date").isNotNull() & F.col("placement").isNotNull())
        .groupBy("placement", F.trunc("date", "month").alias("month_start"))
        .agg(
            agg.sum0_double("cost").alias("cost"),
            agg.sum0_long("post_click_conversions").alias("conversions"),
        )
        .withColumn("romi", guarded_ratio("cost", "conversions"))
    )
    w = Window.partitionBy("placement").orderBy("month_start")
    adjacent = F.lag("month_start").over(w) == F.add_months("month_start", -1)
    return monthly.select(
        "placement",
        "month_start",
        "cost",
        "conversions",
        "romi",
        F.when(adjacent, F.col("cost") - F.lag("cost").over(w)).alias("cost_change"),
        F.when(adjacent, F.col("romi") - F.lag("romi").over(w)).alias("romi_change"),
    )


def placement_month_over_month_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Placements whose cost or cost per conversion moved month to month."""
    return placement_month_over_month(with_date_and_romi(ad_rows(spark, tables_dir), year))


PLACEMENT_MONTH_OVER_MONTH_SQL = AD_ROWS_CTE + """
SELECT placement, month_start, cost, conversions, romi,
  CASE WHEN lag(month_start) OVER w = month_start - INTERVAL 1 MONTH THEN cost - lag(cost) OVER w END AS cost_change,
  CASE WHEN lag(month_start) OVER w = month_start - INTERVAL 1 MONTH THEN romi - lag(romi) OVER w END AS romi_change
FROM (
  SELECT placement, CAST(date_trunc('month', date) AS DATE) AS month_start,
    coalesce(sum(cost), 0.0) AS cost,
    CAST(coalesce(sum(post_click_conversions), 0) AS BIGINT) AS conversions,
    CASE WHEN coalesce(sum(post_click_conversions), 0) > 0
         THEN coalesce(sum(cost), 0.0) / sum(post_click_conversions) ELSE 0.0 END AS romi
  FROM ad_rows WHERE date IS NOT NULL AND placement IS NOT NULL GROUP BY 1, 2
) m
WINDOW w AS (PARTITION BY placement ORDER BY month_start)
"""
