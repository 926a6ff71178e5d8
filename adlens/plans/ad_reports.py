"""Daily and monthly cost and cost-per-conversion reports on the ad rows.

These are the tables behind the dashboard's charts. All of them start
from ``ad_rows`` (one scan, NaN normalised) plus the derived ``date`` and
``romi`` fields. Jobs that need several figures build the compact daily
summary once (``daily_summary``: one row per date and campaign) and derive
everything else from it, so the fact rows are scanned once per job.

"romi" is the dashboard's name for cost per conversion (cost divided by
post-click conversions, 0 without conversions); it is not a return on
investment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.dates import DEFAULT_YEAR, month_anchor
from adlens.functions.labels import label_number
from adlens.operators import aggregates as agg
from adlens.operators.calendar import calendar_of, per_key_calendar, span
from adlens.operators.derive import with_date, with_date_and_romi, with_romi
from adlens.operators.filters import check_selection, filter_in
from adlens.operators.materialize import reuse
from adlens.operators.ordering import domain_index, natural_order_keys, with_position
from adlens.plans.duck_sql import AD_ROWS_CTE
from adlens.sources.snapshots import write_snapshot
from adlens.sources.tables import ad_rows
from adlens.config import new_run_dir

TOTAL_SERIES = "Total"
DEFAULT_MONTH_DOMAIN = ("April", "May", "June")


def derived_rows(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Ad rows with ``date``, ``romi`` and ``date_month`` added."""
    return with_date_and_romi(ad_rows(spark, tables_dir), year)


def summary_of(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The daily summary, materialised once for jobs that read it often."""
    return reuse(agg.daily_summary(derived_rows(spark, tables_dir, year)))


# --- row level ---------------------------------------------------------------

def row_cost_per_conversion_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every ad row (repeats and undatable rows included) with its date and
    guarded cost per conversion. A narrow projection: no shuffle."""
    rows = with_romi(with_date(ad_rows(spark, tables_dir), year))
    return rows.select(
        "month", "day", "campaign_number", "cost", "post_click_conversions", "date", "romi"
    )


ROW_COST_PER_CONVERSION_SQL = AD_ROWS_CTE + """
SELECT month, day, campaign_number, cost, post_click_conversions, date, romi FROM ad_rows
"""


def placement_ratio_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (placement, romi) point per row with both known; zeros and
    repeats kept, dates not needed. A map-only plan, never collected."""
    rows = with_romi(ad_rows(spark, tables_dir))
    return rows.select("placement", "romi").dropna(how="any", subset=["placement", "romi"])


PLACEMENT_RATIO_POINTS_SQL = AD_ROWS_CTE + """
SELECT placement, romi FROM ad_rows WHERE placement IS NOT NULL AND romi IS NOT NULL
"""


# --- daily -------------------------------------------------------------------

def daily_campaign_cost_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Cost per (date, campaign) on the days each campaign has rows."""
    summary = agg.daily_summary(derived_rows(spark, tables_dir, year))
    return agg.daily_campaign_cost(summary)


DAILY_CAMPAIGN_COST_SQL = AD_ROWS_CTE + """
SELECT date, campaign_number, coalesce(sum(cost), 0.0) AS cost
FROM ad_rows WHERE date IS NOT NULL AND campaign_number IS NOT NULL
GROUP BY date, campaign_number
"""


def _total_over_calendar(summary: DataFrame) -> DataFrame:
    totals = agg.daily_total(summary)
    return (
        calendar_of(summary)
        .join(totals, "date", "left")
        .select("date", F.coalesce("total", F.lit(0.0)).alias("total"))
    )


def daily_total_cost_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Total cost per day over all rows, every day of the span present
    (0 on days without rows)."""
    return _total_over_calendar(summary_of(spark, tables_dir, year))


CALENDAR_CTE = """
, cal AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT min(date) AS lo, max(date) AS hi FROM ad_rows) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
)
"""

DAILY_TOTAL_COST_SQL = AD_ROWS_CTE + CALENDAR_CTE + """
SELECT cal.date, coalesce(sum(r.cost), 0.0) AS total
FROM cal LEFT JOIN ad_rows r ON r.date = cal.date
GROUP BY cal.date
"""


def daily_campaign_usage_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows and mean row cost per conversion per (date, campaign)."""
    summary = agg.daily_summary(derived_rows(spark, tables_dir, year))
    return agg.daily_usage(summary).select("date", "campaign_number", "usage_count", "avg_romi")


DAILY_CAMPAIGN_USAGE_SQL = AD_ROWS_CTE + """
SELECT date, campaign_number, count(*) AS usage_count, avg(romi) AS avg_romi
FROM ad_rows WHERE date IS NOT NULL AND campaign_number IS NOT NULL
GROUP BY date, campaign_number
"""


def daily_campaign_summary_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, out_dir: str | None = None) -> DataFrame:
    """Write the compact daily summary (null campaign kept) as a table and
    return it as read back. Every daily and monthly cost figure can be
    rebuilt from it without touching the fact rows again."""
    summary = agg.daily_summary(derived_rows(spark, tables_dir, year))
    target = out_dir or f"{new_run_dir(spark, 'daily_campaign_summary')}/table"
    path = write_snapshot(summary, target)
    return spark.read.parquet(path)


DAILY_CAMPAIGN_SUMMARY_SQL = AD_ROWS_CTE + """
SELECT date, monthname(date) AS month, campaign_number,
  count(*) AS rows,
  coalesce(sum(cost), 0.0) AS cost_sum,
  CAST(coalesce(sum(post_click_conversions), 0) AS BIGINT) AS conversions_sum,
  coalesce(sum(romi), 0.0) AS romi_sum,
  count(romi) AS romi_count
FROM ad_rows WHERE date IS NOT NULL
GROUP BY date, campaign_number
"""


# --- monthly -----------------------------------------------------------------

def monthly_campaign_mean_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean row cost per conversion per raw month text and campaign, zeros
    from rows without conversions included; the day plays no part."""
    return agg.monthly_mean_ratio(with_romi(ad_rows(spark, tables_dir)))


MONTHLY_CAMPAIGN_MEAN_RATIO_SQL = AD_ROWS_CTE + """
SELECT month, campaign_number, avg(romi) AS romi, count(*) AS rows
FROM ad_rows WHERE month IS NOT NULL AND campaign_number IS NOT NULL
GROUP BY month, campaign_number
"""


def monthly_pooled_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw month text: total cost, total conversions, guarded ratio."""
    return agg.monthly_pooled_ratio(ad_rows(spark, tables_dir))


MONTHLY_POOLED_RATIO_SQL = AD_ROWS_CTE + """
SELECT month, cost, conversions,
  CASE WHEN conversions > 0 THEN cost / conversions ELSE 0.0 END AS romi
FROM (
  SELECT month, coalesce(sum(cost), 0.0) AS cost,
    CAST(coalesce(sum(post_click_conversions), 0) AS BIGINT) AS conversions
  FROM ad_rows WHERE month IS NOT NULL GROUP BY month
) m
"""


def monthly_pooled_ratio_ordered_job(
    spark: SparkSession, tables_dir: str, domain: Sequence[str] = DEFAULT_MONTH_DOMAIN
) -> DataFrame:
    """The pooled monthly ratio with each month's place in a calendar
    order: ``month_index`` is its 1-based place in ``domain`` (NULL outside
    it), ``position`` numbers the months in that order, outsiders last."""
    pooled = agg.monthly_pooled_ratio(ad_rows(spark, tables_dir)).withColumn(
        "month_index", domain_index("month", list(domain))
    )
    ordered = with_position(pooled, [F.col("month_index").asc_nulls_last(), F.col("month").asc()])
    return ordered.select("month", "month_index", "position", "cost", "conversions", "romi")


MONTHLY_POOLED_RATIO_ORDERED_SQL = AD_ROWS_CTE + """
SELECT month, month_index,
  CAST(row_number() OVER (ORDER BY month_index ASC NULLS LAST, month) AS INTEGER) AS position,
  cost, conversions, romi
FROM (
  SELECT month, cost, conversions,
    CASE WHEN conversions > 0 THEN cost / conversions ELSE 0.0 END AS romi,
    CAST(CASE month WHEN 'April' THEN 1 WHEN 'May' THEN 2 WHEN 'June' THEN 3 END AS INTEGER)
      AS month_index
  FROM (
    SELECT month, coalesce(sum(cost), 0.0) AS cost,
      CAST(coalesce(sum(post_click_conversions), 0) AS BIGINT) AS conversions
    FROM ad_rows WHERE month IS NOT NULL GROUP BY month
  ) m
) o
"""


def monthly_ratio_three_ways_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per month of date and campaign: mean of row ratios, ratio of summed
    cost to summed conversions, and the mean of daily mean ratios."""
    summary = agg.daily_summary(derived_rows(spark, tables_dir, year))
    return agg.monthly_three_ways(summary)


MONTHLY_RATIO_THREE_WAYS_SQL = AD_ROWS_CTE + """
, daily AS (
  SELECT date, campaign_number, avg(romi) AS day_mean
  FROM ad_rows WHERE date IS NOT NULL AND campaign_number IS NOT NULL
  GROUP BY date, campaign_number
), pooled AS (
  SELECT monthname(date) AS month, campaign_number,
    avg(romi) AS mean_of_rows,
    coalesce(sum(cost), 0.0) AS c, coalesce(sum(post_click_conversions), 0) AS v
  FROM ad_rows WHERE date IS NOT NULL AND campaign_number IS NOT NULL
  GROUP BY 1, 2
), dm AS (
  SELECT monthname(date) AS month, campaign_number, avg(day_mean) AS mean_of_daily_means
  FROM daily GROUP BY 1, 2
)
SELECT p.month, p.campaign_number, p.mean_of_rows,
  CASE WHEN p.v > 0 THEN p.c / p.v ELSE 0.0 END AS ratio_of_sums,
  dm.mean_of_daily_means
FROM pooled p JOIN dm USING (month, campaign_number)
"""


def monthly_usage_report_job(
    spark: SparkSession,
    tables_dir: str,
    campaigns: Sequence[str] | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Monthly rows per campaign and the unweighted mean over active days of
    each day's mean cost per conversion. ``campaigns`` (default all) keeps
    only the listed labels; an empty list is an error."""
    campaigns = check_selection(campaigns, "campaign selection")
    summary = agg.daily_summary(derived_rows(spark, tables_dir, year))
    monthly = agg.monthly_usage(agg.daily_usage(summary))
    return filter_in(monthly, "campaign_number", campaigns).select(
        "month", "campaign_number", "usage_count", "avg_romi"
    )


MONTHLY_USAGE_REPORT_SQL = AD_ROWS_CTE + """
SELECT monthname(date) AS month, campaign_number,
  CAST(sum(day_count) AS BIGINT) AS usage_count, avg(day_mean) AS avg_romi
FROM (
  SELECT date, campaign_number, count(*) AS day_count, avg(romi) AS day_mean
  FROM ad_rows WHERE date IS NOT NULL AND campaign_number IS NOT NULL
  GROUP BY date, campaign_number
) d
GROUP BY 1, 2
"""


# --- labels and selections ---------------------------------------------------

def campaign_natural_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw campaign labels numbered in natural order (``camp 2``
    before ``camp 10``, unnumbered labels last, then byte order)."""
    labels = agg.distinct_values(ad_rows(spark, tables_dir), "campaign_number")
    ordered = with_position(labels, natural_order_keys("campaign_number"))
    return ordered.select(
        "campaign_number",
        label_number("campaign_number").alias("label_number"),
        F.col("position").cast("bigint").alias("position"),
    )


CAMPAIGN_NATURAL_ORDER_SQL = """
WITH labels AS (
  SELECT DISTINCT campaign_number FROM ad_performance WHERE campaign_number IS NOT NULL
), parsed AS (
  SELECT campaign_number,
    CASE WHEN regexp_matches(
           coalesce(string_split_regex(regexp_replace(campaign_number, '^\\s+|\\s+$', '', 'g'),
                                       '\\s+')[2], ''),
           '^[+-]?[0-9]+$')
         THEN TRY_CAST(string_split_regex(regexp_replace(campaign_number, '^\\s+|\\s+$', '', 'g'),
                                          '\\s+')[2] AS BIGINT) END AS label_number
  FROM labels
)
SELECT campaign_number, label_number,
  row_number() OVER (ORDER BY label_number ASC NULLS LAST, campaign_number) AS position
FROM parsed
"""


def campaign_daily_series_job(
    spark: SparkSession, tables_dir: str, campaign: str = "camp 1", year: int = DEFAULT_YEAR
) -> DataFrame:
    """One campaign's cost on every day of the whole table's calendar:
    NULL on days it has no row, 0 when its rows there lack costs."""
    summary = summary_of(spark, tables_dir, year)
    own = summary.where(F.col("campaign_number") == F.lit(campaign)).select(
        "date", F.col("cost_sum").alias("cost")
    )
    return calendar_of(summary).join(own, "date", "left")


CAMPAIGN_DAILY_SERIES_SQL = AD_ROWS_CTE + CALENDAR_CTE + """
, own AS (
  SELECT date, coalesce(sum(cost), 0.0) AS cost FROM ad_rows
  WHERE date IS NOT NULL AND campaign_number = 'camp 1' GROUP BY date
)
SELECT cal.date, own.cost FROM cal LEFT JOIN own USING (date)
"""


def campaign_missing_days_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """(campaign, date) pairs inside the table's date span on which the
    campaign has no dated row."""
    summary = summary_of(spark, tables_dir, year)
    seen = summary.where(F.col("campaign_number").isNotNull()).select("campaign_number", "date")
    campaigns = seen.select("campaign_number").distinct()
    full = per_key_calendar(campaigns, *span(summary))
    return full.join(seen, ["campaign_number", "date"], "left_anti")


CAMPAIGN_MISSING_DAYS_SQL = AD_ROWS_CTE + CALENDAR_CTE + """
, seen AS (
  SELECT DISTINCT campaign_number, date FROM ad_rows
  WHERE date IS NOT NULL AND campaign_number IS NOT NULL
)
SELECT c.campaign_number, cal.date
FROM (SELECT DISTINCT campaign_number FROM seen) c CROSS JOIN cal
WHERE NOT EXISTS (
  SELECT 1 FROM seen s WHERE s.campaign_number = c.campaign_number AND s.date = cal.date)
"""


def calendar_empty_days_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Days inside the table's date span on which no dated row falls."""
    summary = summary_of(spark, tables_dir, year)
    return calendar_of(summary).join(summary.select("date"), "date", "left_anti")


CALENDAR_EMPTY_DAYS_SQL = AD_ROWS_CTE + CALENDAR_CTE + """
SELECT date FROM cal WHERE date NOT IN (SELECT date FROM ad_rows WHERE date IS NOT NULL)
"""


def cost_report(spark: SparkSession, summary: DataFrame, series: Sequence[str] | None = None) -> DataFrame:
    """The daily cost and monthly ratio report from a daily summary.

    metric 'cost': for every calendar day, each campaign label's cost (NULL
    on days without its rows) and series 'Total' over all rows (0 on
    empty days). metric 'romi', dated on each present month's 15th: per
    campaign the mean row ratio, for 'Total' the month's summed cost over
    summed conversions. ``series`` filters only which series are returned;
    the total and the calendar always cover every row.
    """
    series = check_selection(series, "series selection")
    by_campaign = summary.where(F.col("campaign_number").isNotNull())
    campaigns = by_campaign.select("campaign_number").distinct()
    campaign_cost = (
        per_key_calendar(campaigns, *span(summary))
        .join(by_campaign.select("date", "campaign_number", "cost_sum"), ["date", "campaign_number"], "left")
        .select(
            "date",
            F.col("campaign_number").alias("series"),
            F.lit("cost").alias("metric"),
            F.col("cost_sum").alias("value"),
        )
    )
    total_cost = _total_over_calendar(summary).select(
        "date", F.lit(TOTAL_SERIES).alias("series"), F.lit("cost").alias("metric"),
        F.col("total").alias("value"),
    )
    anchored = summary.withColumn("anchor", month_anchor("date"))
    campaign_ratio = (
        anchored.where(F.col("campaign_number").isNotNull())
        .groupBy("anchor", "campaign_number")
        .agg(F.sum("romi_sum").alias("s"), F.sum("romi_count").alias("n"))
        .select(
            F.col("anchor").alias("date"),
            F.col("campaign_number").alias("series"),
            F.lit("romi").alias("metric"),
            agg.mean_of(F.col("s"), F.col("n")).alias("value"),
        )
    )
    total_ratio = (
        anchored.groupBy("anchor")
        .agg(F.sum("cost_sum").alias("c"), F.sum("conversions_sum").alias("v"))
        .select(
            F.col("anchor").alias("date"),
            F.lit(TOTAL_SERIES).alias("series"),
            F.lit("romi").alias("metric"),
            F.when(F.col("v") > 0, F.col("c") / F.col("v")).otherwise(F.lit(0.0)).alias("value"),
        )
    )
    report = (
        campaign_cost.unionByName(total_cost)
        .unionByName(campaign_ratio)
        .unionByName(total_ratio)
    )
    return report if series is None else report.where(F.col("series").isin(series))


def cost_and_ratio_report_job(
    spark: SparkSession,
    tables_dir: str,
    series: Sequence[str] | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Daily cost per campaign and in total over a gap-free calendar, with
    monthly cost-per-conversion points on each month's 15th."""
    return cost_report(spark, summary_of(spark, tables_dir, year), series)


def selected_cost_series_job(
    spark: SparkSession,
    tables_dir: str,
    series: Sequence[str] | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """The daily cost part of the report cut to chosen series (default
    all). Selecting changes which rows appear, never a value: 'Total'
    always sums every row of the day."""
    report = cost_report(spark, summary_of(spark, tables_dir, year), series)
    return report.where(F.col("metric") == "cost").select("date", "series", F.col("value").alias("cost"))


COST_AND_RATIO_REPORT_SQL = AD_ROWS_CTE + CALENDAR_CTE + """
, camp AS (SELECT DISTINCT campaign_number FROM ad_rows
           WHERE date IS NOT NULL AND campaign_number IS NOT NULL),
day_camp AS (
  SELECT date, campaign_number, coalesce(sum(cost), 0.0) AS cost FROM ad_rows
  WHERE date IS NOT NULL AND campaign_number IS NOT NULL GROUP BY 1, 2
),
day_total AS (SELECT date, coalesce(sum(cost), 0.0) AS cost FROM ad_rows
              WHERE date IS NOT NULL GROUP BY 1)
SELECT cal.date, camp.campaign_number AS series, 'cost' AS metric, dc.cost AS value
FROM cal CROSS JOIN camp
LEFT JOIN day_camp dc ON dc.date = cal.date AND dc.campaign_number = camp.campaign_number
UNION ALL
SELECT cal.date, 'Total', 'cost', coalesce(t.cost, 0.0)
FROM cal LEFT JOIN day_total t ON t.date = cal.date
UNION ALL
SELECT CAST(date_trunc('month', date) + INTERVAL 14 DAY AS DATE), campaign_number, 'romi', avg(romi)
FROM ad_rows WHERE date IS NOT NULL AND campaign_number IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT CAST(date_trunc('month', date) + INTERVAL 14 DAY AS DATE), 'Total', 'romi',
  CASE WHEN coalesce(sum(post_click_conversions), 0) > 0
       THEN coalesce(sum(cost), 0.0) / sum(post_click_conversions) ELSE 0.0 END
FROM ad_rows WHERE date IS NOT NULL GROUP BY 1
"""

SELECTED_COST_SERIES_SQL = AD_ROWS_CTE + CALENDAR_CTE + """
, camp AS (SELECT DISTINCT campaign_number FROM ad_rows
           WHERE date IS NOT NULL AND campaign_number IS NOT NULL),
day_camp AS (
  SELECT date, campaign_number, coalesce(sum(cost), 0.0) AS cost FROM ad_rows
  WHERE date IS NOT NULL AND campaign_number IS NOT NULL GROUP BY 1, 2
),
day_total AS (SELECT date, coalesce(sum(cost), 0.0) AS cost FROM ad_rows
              WHERE date IS NOT NULL GROUP BY 1)
SELECT cal.date, camp.campaign_number AS series, dc.cost AS cost
FROM cal CROSS JOIN camp
LEFT JOIN day_camp dc ON dc.date = cal.date AND dc.campaign_number = camp.campaign_number
UNION ALL
SELECT cal.date, 'Total', coalesce(t.cost, 0.0)
FROM cal LEFT JOIN day_total t ON t.date = cal.date
"""


# --- breakdowns shown beside the charts --------------------------------------

def engagement_conversions_report_job(
    spark: SparkSession, tables_dir: str, campaigns: Sequence[str] | None = None
) -> DataFrame:
    """Conversions per observed engagement level and campaign for the
    selected campaigns (default all; an empty list is an error). The
    selection is a filter below the aggregate, so it reaches the scan."""
    campaigns = check_selection(campaigns, "campaign selection")
    rows = filter_in(ad_rows(spark, tables_dir), "campaign_number", campaigns)
    return agg.engagement_conversions(rows)


ENGAGEMENT_CONVERSIONS_REPORT_SQL = AD_ROWS_CTE + """
SELECT user_engagement, campaign_number,
  CAST(coalesce(sum(post_click_conversions), 0) AS BIGINT) AS conversions
FROM ad_rows WHERE user_engagement IS NOT NULL AND campaign_number IS NOT NULL
GROUP BY 1, 2
"""


def above_threshold_ranking(rows: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Campaigns ranked by the mean ratio of their rows above ``threshold``;
    ties by label byte order, so positions are distinct."""
    means = agg.mean_above_threshold(rows, threshold)
    ranked = with_position(means, [F.col("romi").desc(), F.col("campaign_number").asc()])
    return ranked.select("campaign_number", "romi", "position")


def above_threshold_ranking_job(spark: SparkSession, tables_dir: str, threshold: float = 1.0) -> DataFrame:
    """The dashboard's "successful campaigns": mean cost per conversion of
    each campaign's rows above ``threshold``, largest first. Because the
    ratio is cost per conversion, the top places hold the most expensive
    conversions."""
    return above_threshold_ranking(with_romi(ad_rows(spark, tables_dir)), threshold)


ABOVE_THRESHOLD_RANKING_SQL = AD_ROWS_CTE + """
SELECT campaign_number, romi,
  CAST(row_number() OVER (ORDER BY romi DESC, campaign_number) AS INTEGER) AS position
FROM (
  SELECT campaign_number, avg(romi) AS romi FROM ad_rows
  WHERE romi > 1 AND campaign_number IS NOT NULL GROUP BY 1
) m
"""


def cost_matrix(summary: DataFrame) -> DataFrame:
    """The daily cost matrix: one row per calendar day with ``costs``, an
    array of (campaign, cost) in natural order (``camp 2`` before ``camp
    10``) with a NULL cost where a campaign has no row that day, and
    ``total`` over every row (0 on empty days). Every day lists the same
    campaigns at the same places. Labels are values, not column names, so
    their number and spelling do not matter."""
    by_campaign = summary.where(F.col("campaign_number").isNotNull()).select("date", "campaign_number", "cost_sum")
    campaigns = with_position(by_campaign.select("campaign_number").distinct(), natural_order_keys("campaign_number"))
    cells = (
        per_key_calendar(campaigns.select("campaign_number"), *span(summary))
        .join(by_campaign, ["date", "campaign_number"], "left")
        .join(campaigns.select("campaign_number", "position"), "campaign_number")
    )
    cell = F.struct("position", F.col("campaign_number").alias("campaign"), F.col("cost_sum").alias("cost"))
    rows = cells.groupBy("date").agg(F.sort_array(F.collect_list(cell)).alias("cells"))
    costs = F.transform("cells", lambda c: F.struct(c["campaign"].alias("campaign"), c["cost"].alias("cost")))
    return _total_over_calendar(summary).join(rows, "date", "left").select("date", costs.alias("costs"), "total")


def daily_cost_matrix_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The daily cost report in the dashboard's wide form."""
    return cost_matrix(summary_of(spark, tables_dir, year))
