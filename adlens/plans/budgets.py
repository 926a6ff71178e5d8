"""Spend against planned budgets.

A budget line plans an amount for one campaign and a span of days; a
campaign's lines add up, whether they overlap or leave days between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.dates import DEFAULT_YEAR
from adlens.operators import aggregates as agg
from adlens.operators.calendar import one_day
from adlens.operators.derive import with_date
from adlens.operators.materialize import reuse
from adlens.plans.duck_sql import AD_ROWS_CTE
from adlens.sources.tables import ad_rows, read_table

PACE_BAND = 0.1


def valid_lines(budgets: DataFrame) -> DataFrame:
    """Approved budget lines: a positive amount, and an end not before its start."""
    return budgets.where(
        F.col("campaign_number").isNotNull()
        & (F.col("budget") > 0)
        & ~F.isnan("budget")
        & (F.col("end_date") >= F.col("start_date"))
    )


def campaign_pacing(rows: DataFrame, budgets: DataFrame, band: float = PACE_BAND) -> DataFrame:
    """Per campaign and day, what was spent since its first budgeted day
    against an even spread of its budget.

    ``rows`` carry a ``date``. Days run from a campaign's first budgeted day
    to its last, or to the latest day with ad rows if that comes first. The
    window runs over one row per campaign and day.
    """
    dated = rows.where(F.col("date").isNotNull())
    lines = valid_lines(budgets)
    days = F.sequence("start_date", "end_date", one_day())
    planned = (
        lines.select("campaign_number", (F.col("budget") / F.size(days)).alias("planned"), F.explode(days).alias("date"))
        .groupBy("campaign_number", "date")
        .agg(F.sum("planned").alias("planned"))
    )
    calendar = (
        lines.groupBy("campaign_number")
        .agg(F.min("start_date").alias("first"), F.max("end_date").alias("last"))
        .select("campaign_number", F.explode(F.sequence("first", "last", one_day())).alias("date"))
        .where(F.col("date") <= dated.agg(F.max("date")).scalar())
    )
    spent = dated.groupBy("campaign_number", "date").agg(agg.sum0_double("cost").alias("spent"))
    to_date = Window.partitionBy("campaign_number").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(planned, ["campaign_number", "date"], "left")
        .join(spent, ["campaign_number", "date"], "left")
        .select(
            "campaign_number",
            "date",
            F.sum(F.coalesce("planned", F.lit(0.0))).over(to_date).alias("planned_to_date"),
            F.sum(F.coalesce("spent", F.lit(0.0))).over(to_date).alias("spent_to_date"),
        )
        .withColumn(
            "status",
            F.when(F.col("spent_to_date") > (1 + band) * F.col("planned_to_date"), "ahead")
            .when(F.col("spent_to_date") < (1 - band) * F.col("planned_to_date"), "behind")
            .otherwise("on_plan"),
        )
    )


def campaign_pacing_job(
    spark: SparkSession, tables_dir: str, band: float = PACE_BAND, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Campaigns spending ahead of or behind their budget, day by day."""
    return campaign_pacing(
        with_date(ad_rows(spark, tables_dir), year), read_table(spark, tables_dir, "campaign_budgets"), band
    )


CAMPAIGN_PACING_SQL = AD_ROWS_CTE + """,
lines AS (
  SELECT campaign_number, start_date, end_date, budget FROM campaign_budgets
  WHERE campaign_number IS NOT NULL AND budget > 0 AND NOT isnan(budget) AND end_date >= start_date
),
days AS (
  SELECT campaign_number, CAST(unnest(generate_series(min(start_date), max(end_date), INTERVAL 1 DAY)) AS DATE) AS date,
    min(start_date) AS first_day
  FROM lines GROUP BY campaign_number
),
paced AS (
  SELECT campaign_number, date,
    (SELECT sum(l.budget * (least(l.end_date, d.date) - l.start_date + 1) / (l.end_date - l.start_date + 1))
     FROM lines l WHERE l.campaign_number = d.campaign_number AND l.start_date <= d.date) AS planned_to_date,
    (SELECT coalesce(sum(a.cost), 0.0) FROM ad_rows a
     WHERE a.campaign_number = d.campaign_number AND a.date BETWEEN d.first_day AND d.date) AS spent_to_date
  FROM days d WHERE date <= (SELECT max(date) FROM ad_rows)
)
SELECT *, CASE WHEN spent_to_date > 1.1 * planned_to_date THEN 'ahead'
  WHEN spent_to_date < 0.9 * planned_to_date THEN 'behind' ELSE 'on_plan' END AS status
FROM paced
"""


def cost_forecast(rows: DataFrame, budgets: DataFrame, days: int = 28, weeks: int = 4) -> DataFrame:
    """Expected cost of each campaign on each of the next ``days`` days, and
    what is left of its budget after each.

    A day is expected to cost what the same weekday did on average in the
    last ``weeks`` weeks, days without rows counting as 0. They end with the
    last day that cost at least half the usual total, since stray rows are
    dated later. ``budget_left`` is NULL without a budget and after its last day.
    """
    daily = reuse(
        rows.where(F.col("date").isNotNull() & F.col("campaign_number").isNotNull())
        .groupBy("campaign_number", "date")
        .agg(agg.sum0_double("cost").alias("cost"))
    )
    totals = daily.groupBy("date").agg(F.sum("cost").alias("total"))
    usual = totals.agg(F.median("total")).scalar()
    last = totals.where(F.col("total") * 2 >= usual).agg(F.max("date").alias("last"))
    known = daily.where(F.col("date") <= last.scalar())
    weekdays = (
        known.where(F.col("date") > F.date_sub(last.scalar(), 7 * weeks))
        .groupBy("campaign_number", F.weekday("date").alias("weekday"))
        .agg((F.sum("cost") / weeks).alias("forecast_cost"))
    )
    ahead = last.select(F.sequence(F.date_add("last", 1), F.date_add("last", days), one_day())).scalar()
    campaigns = weekdays.select("campaign_number").distinct()
    plans = (
        valid_lines(budgets)
        .groupBy("campaign_number")
        .agg(F.sum("budget").alias("budget"), F.min("start_date").alias("first"), F.max("end_date").alias("end"))
    )
    spent = (
        known.join(plans, "campaign_number")
        .where(F.col("date") >= F.col("first"))
        .groupBy("campaign_number")
        .agg(F.sum("cost").alias("spent"))
    )
    to_date = Window.partitionBy("campaign_number").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        campaigns.select("campaign_number", F.explode(ahead).alias("date"))
        .withColumn("weekday", F.weekday("date"))
        .join(weekdays, ["campaign_number", "weekday"], "left")
        .withColumn("forecast_cost", F.coalesce("forecast_cost", F.lit(0.0)))
        .join(plans, "campaign_number", "left")
        .join(spent, "campaign_number", "left")
        .withColumn("left", F.col("budget") - F.coalesce("spent", F.lit(0.0)) - F.sum("forecast_cost").over(to_date))
        .select("campaign_number", "date", "forecast_cost", F.when(F.col("date") <= F.col("end"), F.col("left")).alias("budget_left"))
    )


def campaign_cost_forecast_job(spark: SparkSession, tables_dir: str, days: int = 28, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each campaign's expected daily cost, to see which budgets run out early."""
    return cost_forecast(with_date(ad_rows(spark, tables_dir), year), read_table(spark, tables_dir, "campaign_budgets"), days)


def budget_exhaustion(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per campaign its whole budget, what was spent of it, and the delivery
    day on which it ran out (NULL while it lasts).

    ``rows`` are ad costs summed per ``campaign_number``, ``date`` and
    ``received_on``, the day of delivery, or finer. Only days between a campaign's first and
    last budgeted day count. Costs below zero that arrive after a budget ran
    out do not undo it.
    """
    plans = (
        valid_lines(budgets)
        .groupBy("campaign_number")
        .agg(F.sum("budget").alias("budget"), F.min("start_date").alias("first"), F.max("end_date").alias("last"))
    )
    daily = (
        rows.join(plans.select("campaign_number", "first", "last"), "campaign_number")
        .where(F.col("date").between(F.col("first"), F.col("last")))
        .groupBy("campaign_number", "received_on")
        .agg(agg.sum0_double("cost").alias("cost"))
    )
    so_far = Window.partitionBy("campaign_number").orderBy("received_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        plans.select("campaign_number", "budget")
        .join(daily.withColumn("total", F.sum("cost").over(so_far)), "campaign_number", "left")
        .groupBy("campaign_number", "budget")
        .agg(
            agg.sum0_double("cost").alias("spent"),
            F.min(F.when(F.col("total") >= F.col("budget"), F.col("received_on"))).alias("exhausted_on"),
        )
    )


BUDGET_EXHAUSTION_SQL = AD_ROWS_CTE + """,
plans AS (
  SELECT campaign_number, sum(budget) AS budget, min(start_date) AS first_day, max(end_date) AS last_day
  FROM campaign_budgets
  WHERE campaign_number IS NOT NULL AND budget > 0 AND NOT isnan(budget) AND end_date >= start_date
  GROUP BY campaign_number
),
daily AS (
  SELECT campaign_number, budget, CAST(received_at AS DATE) AS received_on, coalesce(sum(cost), 0.0) AS cost
  FROM plans JOIN ad_rows USING (campaign_number)
  WHERE date BETWEEN first_day AND last_day GROUP BY ALL
),
running AS (
  SELECT *, sum(cost) OVER (PARTITION BY campaign_number ORDER BY received_on) AS total FROM daily
)
SELECT p.campaign_number, p.budget, coalesce(sum(r.cost), 0.0) AS spent,
  min(CASE WHEN r.total >= p.budget THEN r.received_on END) AS exhausted_on
FROM plans p LEFT JOIN running r ON r.campaign_number = p.campaign_number
GROUP BY p.campaign_number, p.budget
"""
