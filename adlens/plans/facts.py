"""The conformed fact table, and what drives the monthly cost per conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.config import new_run_dir
from adlens.functions.dates import DEFAULT_YEAR, month_name
from adlens.operators import aggregates as agg
from adlens.operators.derive import with_date
from adlens.operators.materialize import reuse
from adlens.plans.duck_sql import AD_ROWS_CTE
from adlens.schema import AD_COLUMNS
from adlens.sources.tables import ad_rows

FACT_KEYS = ["date", "campaign_number", "user_engagement", "banner", "placement"]
FACT_MEASURES = ["displays", "cost", "clicks", "revenue", "post_click_conversions", "post_click_sales_amount"]


def conformed_label(label: str) -> Column:
    """A label in lower case, without outer white space and with single spaces inside."""
    return F.lower(F.trim(F.regexp_replace(label, r"[ \t\n\r]+", " ")))


def conformed_facts(rows: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per day, campaign, engagement, banner and placement.

    Spellings of campaign and engagement that differ in case or white space
    are merged first; rows then equal in every column are one delivery and
    count once. Rows without a date are left out. NULL is a key of its own,
    and a measure without any value stays NULL.
    """
    labels = {c: conformed_label(c) for c in ("campaign_number", "user_engagement")}
    deliveries = with_date(rows.withColumns(labels).select(*AD_COLUMNS), year).where(F.col("date").isNotNull()).distinct()
    return deliveries.groupBy(*FACT_KEYS).agg(
        F.count(F.lit(1)).alias("deliveries"), *[F.sum(c).alias(c) for c in FACT_MEASURES]
    )


def conformed_ad_facts_job(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Write the fact table for reporting and return it."""
    facts = conformed_facts(ad_rows(spark, tables_dir), year)
    table = table_dir or f"{new_run_dir(spark, 'conformed_ad_facts')}/ad_facts"
    facts.write.parquet(table)
    return spark.read.schema(facts.schema).parquet(table)


CONFORMED_AD_FACTS_SQL = AD_ROWS_CTE + r""",
deliveries AS (
  SELECT DISTINCT date,
    lower(trim(regexp_replace(campaign_number, '[ \t\n\r]+', ' ', 'g'))) AS campaign_number,
    lower(trim(regexp_replace(user_engagement, '[ \t\n\r]+', ' ', 'g'))) AS user_engagement,
    banner, placement, displays, cost, clicks, revenue, post_click_conversions, post_click_sales_amount, received_at
  FROM ad_rows WHERE date IS NOT NULL
)
SELECT date, campaign_number, user_engagement, banner, placement, count(*) AS deliveries,
  CAST(sum(displays) AS BIGINT) AS displays, sum(cost) AS cost, CAST(sum(clicks) AS BIGINT) AS clicks,
  sum(revenue) AS revenue, CAST(sum(post_click_conversions) AS BIGINT) AS post_click_conversions,
  sum(post_click_sales_amount) AS post_click_sales_amount
FROM deliveries GROUP BY ALL
"""


def monthly_ratio_drivers(rows: DataFrame) -> DataFrame:
    """Each campaign's part in the change of the overall cost per conversion
    from one month to the next.

    ``rows`` carry a ``date``. A campaign contributes by spending more or less than the
    month before's overall ratio would allow for its conversions, so that the
    contributions of a month add up to the change. Months are compared where
    both have conversions. All sums are taken once, per month and campaign.
    """
    sums = (
        rows.where(F.col("date").isNotNull())
        .groupBy(F.trunc("date", "month").alias("at"), "campaign_number")
        .agg(agg.sum0_double("cost").alias("cost"), agg.sum0_long("post_click_conversions").alias("conversions"))
    )
    none = {"cost": F.lit(0.0), "conversions": F.lit(0).cast("long")}
    before = {f"previous_{c}": F.col(c) for c in none}
    now = sums.withColumns({f"previous_{c}": zero for c, zero in none.items()})
    after = sums.withColumns(before).withColumns(none | {"at": F.add_months("at", 1)})
    measures = [*none, *before]
    both = reuse(now.unionByName(after).groupBy("at", "campaign_number").agg(*[F.sum(c).alias(c) for c in measures]))
    totals = (
        both.groupBy("at")
        .agg(*[F.sum(c).alias(f"all_{c}") for c in measures])
        .where("all_conversions > 0 AND all_previous_conversions > 0")
        .withColumn("ratio", F.col("all_previous_cost") / F.col("all_previous_conversions"))
    )
    excess = (F.col("cost") - F.col("ratio") * F.col("conversions")) / F.col("all_conversions")
    excess_before = (F.col("previous_cost") - F.col("ratio") * F.col("previous_conversions")) / F.col("all_previous_conversions")
    return both.join(totals, "at").select(
        month_name("at").alias("month"), "campaign_number", *measures, (excess - excess_before).alias("contribution")
    )


def monthly_ratio_drivers_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Which campaigns made conversions dearer or cheaper than the month before."""
    return monthly_ratio_drivers(with_date(ad_rows(spark, tables_dir), year))


MONTHLY_RATIO_DRIVERS_SQL = AD_ROWS_CTE + """,
sums AS (
  SELECT month(date) AS m, campaign_number, coalesce(sum(cost), 0.0) AS cost,
    CAST(coalesce(sum(post_click_conversions), 0) AS BIGINT) AS conversions
  FROM ad_rows WHERE date IS NOT NULL GROUP BY ALL
),
totals AS (SELECT m, sum(cost) AS c, sum(conversions) AS k FROM sums GROUP BY m),
changes AS (
  SELECT n.m, n.k, p.k AS pk, p.c / p.k AS pr FROM totals n JOIN totals p ON p.m = n.m - 1 WHERE n.k > 0 AND p.k > 0
),
pairs AS (
  SELECT DISTINCT c.*, s.campaign_number FROM changes c JOIN sums s ON s.m IN (c.m, c.m - 1)
)
SELECT monthname(make_date(2024, x.m, 1)) AS month, x.campaign_number,
  coalesce(n.cost, 0.0) AS cost, coalesce(n.conversions, 0) AS conversions,
  coalesce(p.cost, 0.0) AS previous_cost, coalesce(p.conversions, 0) AS previous_conversions,
  (coalesce(n.cost, 0.0) - pr * coalesce(n.conversions, 0)) / x.k
    - (coalesce(p.cost, 0.0) - pr * coalesce(p.conversions, 0)) / x.pk AS contribution
FROM pairs x
LEFT JOIN sums n ON n.m = x.m AND n.campaign_number IS NOT DISTINCT FROM x.campaign_number
LEFT JOIN sums p ON p.m = x.m - 1 AND p.campaign_number IS NOT DISTINCT FROM x.campaign_number
"""
