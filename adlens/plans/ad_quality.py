"""Load checks on the delivered ad rows.

The feed arrives dirty: repeated deliveries, late rows, undatable rows,
odd labels and missing or negative measures. These jobs count and isolate
those defects so a load can be judged before the reports run. Every
row-level check is one conditional count in a single aggregation pass;
only the repeated-row check needs a shuffle (grouping on all columns).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.dates import DEFAULT_YEAR, date_from_parts, month_number
from adlens.functions.labels import is_numbered
from adlens.functions.times import MICROS_PER_DAY
from adlens.operators.aggregates import sum0_double
from adlens.plans.duck_sql import AD_ROWS_CTE, DATE_EXPR
from adlens.schema import AD_COLUMNS, AD_ROW_SCHEMA
from adlens.sources.tables import ad_rows, read_table

LATE_AFTER_DAYS = 31

# Check names in report order.
QUALITY_CHECKS = [
    "null_month",
    "null_day",
    "invalid_date",
    "null_campaign",
    "unnumbered_campaign",
    "null_engagement",
    "null_placement",
    "null_cost",
    "negative_cost",
    "null_conversions",
    "negative_conversions",
    "clicks_above_displays",
    "repeated_row",
    "late_row",
]


def _day_start_micros(date: Column) -> Column:
    return F.unix_date(date).cast("bigint") * F.lit(MICROS_PER_DAY)


def lag_days(date: Column, received_at: Column) -> Column:
    """Whole days from 00:00 UTC of ``date`` to ``received_at``, rounded down."""
    diff = F.unix_micros(received_at) - _day_start_micros(date)
    return ((diff - F.pmod(diff, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def row_checks(raw: DataFrame, year: int = DEFAULT_YEAR) -> dict[str, Column]:
    """Boolean defect tests per row of the raw (un-normalised) ad rows."""
    date = date_from_parts("month", "day", year)
    cost = F.col("cost")
    conv = F.col("post_click_conversions")
    late = (
        F.unix_micros(F.col("received_at")) - _day_start_micros(date)
        >= F.lit(LATE_AFTER_DAYS * MICROS_PER_DAY)
    )
    return {
        "null_month": F.col("month").isNull(),
        "null_day": F.col("day").isNull(),
        "invalid_date": F.col("month").isNotNull() & F.col("day").isNotNull() & date.isNull(),
        "null_campaign": F.col("campaign_number").isNull(),
        "unnumbered_campaign": F.col("campaign_number").isNotNull()
        & ~is_numbered("campaign_number"),
        "null_engagement": F.col("user_engagement").isNull(),
        "null_placement": F.col("placement").isNull(),
        "null_cost": cost.isNull() | F.isnan(cost),
        "negative_cost": cost < 0,
        "null_conversions": conv.isNull(),
        "negative_conversions": conv < 0,
        "clicks_above_displays": F.col("clicks") > F.col("displays"),
        "late_row": date.isNotNull() & late,
    }


def quality_report(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per check with the number of rows failing it (0 when none).

    One pass: the rows are grouped on all columns (which the repeated-row
    check needs anyway; partial aggregation collapses local copies before
    the shuffle), and every per-row check is then counted on the distinct
    rows, weighted by their number of copies."""
    copies = duplicate_counts(raw)
    checks = row_checks(copies, year)
    counts = copies.agg(
        *[
            F.coalesce(F.sum(F.when(test, F.col("copies"))), F.lit(0)).alias(name)
            for name, test in checks.items()
        ],
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_row"),
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("check"), F.col(name).cast("bigint").alias("rows"))
                    for name in QUALITY_CHECKS
                ]
            )
        )
    )


def ads_quality_report_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Count each kind of defect in the delivered ad rows."""
    raw = read_table(spark, tables_dir, "ad_performance", AD_ROW_SCHEMA)
    return quality_report(raw, year)


ADS_QUALITY_REPORT_SQL = AD_ROWS_CTE + """
, raw AS (SELECT * FROM ad_performance),
d AS (SELECT *, DATE_EXPR AS date FROM ad_m)
SELECT 'null_month' AS "check", count(*) FILTER (WHERE month IS NULL) AS rows FROM d
UNION ALL SELECT 'null_day', count(*) FILTER (WHERE day IS NULL) FROM d
UNION ALL SELECT 'invalid_date',
  count(*) FILTER (WHERE month IS NOT NULL AND day IS NOT NULL AND date IS NULL) FROM d
UNION ALL SELECT 'null_campaign', count(*) FILTER (WHERE campaign_number IS NULL) FROM d
UNION ALL SELECT 'unnumbered_campaign', count(*) FILTER (WHERE campaign_number IS NOT NULL AND NOT
  regexp_matches(coalesce(string_split_regex(regexp_replace(campaign_number, '^\\s+|\\s+$', '', 'g'),
                                               '\\s+')[2], ''), '^[+-]?[0-9]+$')) FROM d
UNION ALL SELECT 'null_engagement', count(*) FILTER (WHERE user_engagement IS NULL) FROM d
UNION ALL SELECT 'null_placement', count(*) FILTER (WHERE placement IS NULL) FROM d
UNION ALL SELECT 'null_cost', count(*) FILTER (WHERE cost IS NULL OR isnan(cost)) FROM d
UNION ALL SELECT 'negative_cost', count(*) FILTER (WHERE cost < 0) FROM d
UNION ALL SELECT 'null_conversions', count(*) FILTER (WHERE post_click_conversions IS NULL) FROM d
UNION ALL SELECT 'negative_conversions', count(*) FILTER (WHERE post_click_conversions < 0) FROM d
UNION ALL SELECT 'clicks_above_displays', count(*) FILTER (WHERE clicks > displays) FROM d
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM raw GROUP BY ALL_COLUMNS_PLACEHOLDER) g
UNION ALL SELECT 'late_row', count(*) FILTER (WHERE date IS NOT NULL AND
  received_at >= timezone('UTC', CAST(date AS TIMESTAMP)) + INTERVAL 31 DAY) FROM d
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(AD_COLUMNS)).replace("DATE_EXPR", DATE_EXPR)


def quarantine_reason(year: int = DEFAULT_YEAR, date: Column | None = None) -> Column:
    """Why a row cannot be dated: the first of null_month, null_day,
    unknown_month and no_such_day that applies; NULL for datable rows.
    Rows that have their ``date`` already need not derive it again."""
    date = date_from_parts("month", "day", year) if date is None else date
    return (
        F.when(F.col("month").isNull(), F.lit("null_month"))
        .when(F.col("day").isNull(), F.lit("null_day"))
        .when(month_number("month").isNull(), F.lit("unknown_month"))
        .when(date.isNull(), F.lit("no_such_day"))
    )


def ads_date_quarantine_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The ad rows that cannot be given a calendar date, with the reason."""
    rows = read_table(spark, tables_dir, "ad_performance", AD_ROW_SCHEMA)
    return (
        rows.withColumn("reason", quarantine_reason(year))
        .where(F.col("reason").isNotNull())
        .select("month", "day", "campaign_number", "received_at", "reason")
    )


ADS_DATE_QUARANTINE_SQL = AD_ROWS_CTE + """
SELECT month, day, campaign_number, received_at,
  CASE WHEN month IS NULL THEN 'null_month'
       WHEN day IS NULL THEN 'null_day'
       WHEN month NOT IN ('January','February','March','April','May','June','July',
                          'August','September','October','November','December')
         THEN 'unknown_month'
       ELSE 'no_such_day' END AS reason
FROM ad_rows WHERE date IS NULL
"""


def delivery_lag_profile(rows: DataFrame) -> DataFrame:
    """Rows, cost and share of dated rows per whole-day delivery lag."""
    per_lag = (
        rows.where(F.col("date").isNotNull())
        .withColumn("lag_days", lag_days(F.col("date"), F.col("received_at")))
        .groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("rows"), sum0_double("cost").alias("cost"))
    )
    # One row per distinct lag value: a small result, so the total over it
    # is a cheap single-task window.
    total = F.sum("rows").over(Window.partitionBy())
    return per_lag.withColumn("share", F.col("rows") / total)


def delivery_lag_profile_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """How late ad rows arrive: rows and cost per whole-day delivery lag."""
    rows = ad_rows(spark, tables_dir).withColumn(
        "date", date_from_parts("month", "day", year)
    )
    return delivery_lag_profile(rows)


DELIVERY_LAG_PROFILE_SQL = AD_ROWS_CTE + """
SELECT lag_days, rows, cost, rows / sum(rows) OVER () AS share FROM (
  SELECT CAST(floor((epoch_us(received_at) - epoch_us(CAST(date AS TIMESTAMP))) / 86400000000.0)
           AS INTEGER) AS lag_days,
         count(*) AS rows, coalesce(sum(cost), 0.0) AS cost
  FROM ad_rows WHERE date IS NOT NULL GROUP BY 1
) g
"""


def duplicate_counts(raw: DataFrame) -> DataFrame:
    """Each distinct row with ``copies``, its number of occurrences.

    Grouping on all columns treats NULL as equal to NULL and NaN as equal
    to NaN. The partial aggregate in each task collapses local repeats
    before the shuffle."""
    return raw.groupBy(*AD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows delivered more than once, byte for byte, with their count."""
    return duplicate_counts(raw).where(F.col("copies") >= 2)


def ads_duplicate_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List ad rows delivered more than once, with how often each appears."""
    return duplicate_rows(read_table(spark, tables_dir, "ad_performance", AD_ROW_SCHEMA))


ADS_DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS copies FROM ad_performance
GROUP BY ALL_COLUMNS_PLACEHOLDER HAVING count(*) >= 2
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(AD_COLUMNS))


# Delivery horizons, in whole days after the row's date, for restatement.
RESTATEMENT_HORIZONS = (1, 7, 30)


def late_cost_restatement(rows: DataFrame, horizons: tuple[int, ...] = RESTATEMENT_HORIZONS) -> DataFrame:
    """Per (date, campaign): the cost known from rows delivered within each
    horizon after the day, the final cost, and the share of the final cost
    that arrived after the longest horizon. One conditional-sum
    aggregation; no join."""
    lag = lag_days(F.col("date"), F.col("received_at"))
    sums = [
        F.coalesce(F.sum(F.when(lag <= h, F.col("cost"))), F.lit(0.0)).alias(f"cost_within_{h}d")
        for h in horizons
    ]
    last = f"cost_within_{max(horizons)}d"
    return (
        rows.where(F.col("date").isNotNull() & F.col("campaign_number").isNotNull())
        .groupBy("date", "campaign_number")
        .agg(*sums, sum0_double("cost").alias("final_cost"))
        .withColumn(
            "late_share",
            F.when(F.col("final_cost") != 0, (F.col("final_cost") - F.col(last)) / F.col("final_cost")),
        )
    )


def late_cost_restatement_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """How much each day's campaign cost changed as late rows arrived."""
    rows = ad_rows(spark, tables_dir).withColumn("date", date_from_parts("month", "day", year))
    return late_cost_restatement(rows)


LATE_COST_RESTATEMENT_SQL = AD_ROWS_CTE + """
SELECT date, campaign_number, c1 AS cost_within_1d, c7 AS cost_within_7d,
  c30 AS cost_within_30d, final_cost,
  CASE WHEN final_cost <> 0 THEN (final_cost - c30) / final_cost END AS late_share
FROM (
  SELECT date, campaign_number,
    coalesce(sum(cost) FILTER (WHERE lag <= 1), 0.0) AS c1,
    coalesce(sum(cost) FILTER (WHERE lag <= 7), 0.0) AS c7,
    coalesce(sum(cost) FILTER (WHERE lag <= 30), 0.0) AS c30,
    coalesce(sum(cost), 0.0) AS final_cost
  FROM (
    SELECT *, floor((epoch_us(received_at) - epoch_us(CAST(date AS TIMESTAMP))) / 86400000000.0)
      AS lag
    FROM ad_rows WHERE date IS NOT NULL AND campaign_number IS NOT NULL
  ) r GROUP BY 1, 2
) g
"""
