"""The daily cost table kept current delivery by delivery, with a feed of
every figure that changed.

Late rows change the cost of days long past. Whoever copied those figures
needs to know which ones changed and from what, and rewriting the whole table
for the few dates of a delivery would cost more with every day. Each batch
therefore reads and writes only the dates that its rows belong to.

Both tables grow by one run per batch. A batch that is replayed after a stop
starts from the same figures as before and adds nothing that is there already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.config import new_run_dir
from adlens.functions.dates import DEFAULT_YEAR
from adlens.functions.times import utc_date
from adlens.operators.aggregates import sum0_double
from adlens.operators.derive import with_date
from adlens.operators.materialize import reuse
from adlens.plans.duck_sql import AD_ROWS_CTE
from adlens.schema import AD_ROW_SCHEMA
from adlens.sources.runs import RUN, append_runs, read_latest, read_runs
from adlens.sources.tables import normalise_ad_rows, table_path
from adlens.streaming.streams import read_stream

_KEYS = [T.StructField("date", T.DateType()), T.StructField("campaign_number", T.StringType())]
_FIGURES = [
    T.StructField("delivered_on", T.DateType()),
    T.StructField("previous_cost", T.DoubleType()),
    T.StructField("previous_count", T.LongType()),
    T.StructField("added_cost", T.DoubleType()),
    T.StructField("added_count", T.LongType()),
]
#: Per date and campaign, what the last delivery added to what was there before it.
CHANGE_SCHEMA = T.StructType([T.StructField(RUN, T.StringType()), *_KEYS, *_FIGURES])

_TOTALS = ["coalesce(previous_cost, 0D) + added_cost AS cost", "coalesce(previous_count, 0L) + added_count AS usage_count"]


def delivered_costs(ads: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Cost and rows that each UTC day's delivery holds per date and campaign."""
    rows = with_date(normalise_ad_rows(ads), year).where("date IS NOT NULL AND campaign_number IS NOT NULL")
    return rows.groupBy("date", "campaign_number", utc_date("received_at").alias("delivered_on")).agg(
        sum0_double("cost").alias("added_cost"), F.count(F.lit(1)).alias("added_count")
    )


def _merged(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """The figures after each delivery, from the current ones and new rows.

    A delivery may reach over several batches: its rows so far are in the
    current figures and are added up with the new ones.
    """
    before = current.where("previous_cost IS NOT NULL").select(
        "date", "campaign_number", F.lit(None).cast("date").alias("delivered_on"),
        F.col("previous_cost").alias("added_cost"), F.col("previous_count").alias("added_count"),
    )
    last = current.select(delivered.columns)
    steps = (
        before.unionByName(last)
        .unionByName(delivered)
        .groupBy("date", "campaign_number", "delivered_on")
        .agg(F.sum("added_cost").alias("added_cost"), F.sum("added_count").alias("added_count"))
    )
    earlier = (
        Window.partitionBy("date", "campaign_number")
        .orderBy(F.col("delivered_on").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return steps.withColumns(
        {"previous_cost": F.sum("added_cost").over(earlier), "previous_count": F.sum("added_count").over(earlier)}
    ).where("delivered_on IS NOT NULL")


def apply_batch(ads: DataFrame, run_id: str, table_dir: str, year: int = DEFAULT_YEAR) -> None:
    """Bring the tables under ``table_dir`` up to date with new ad rows.
    ``run_id`` rises from batch to batch."""
    spark, columns = ads.sparkSession, CHANGE_SCHEMA.fieldNames()
    delivered = reuse(delivered_costs(ads, year))
    dates = [r["date"] for r in delivered.select("date").distinct().collect()]  # days of a calendar
    if not dates:
        return
    current = read_latest(spark, f"{table_dir}/daily", CHANGE_SCHEMA, "date", before=run_id).where(F.col("date").isin(dates))
    figures = reuse(_merged(current, delivered).withColumn(RUN, F.lit(run_id)).select(columns))
    parts = {"parts": F.collect_set("date")}
    changed = figures.join(delivered.select("date", "campaign_number", "delivered_on"), ["date", "campaign_number", "delivered_on"], "left_semi")
    append_runs(changed.select(columns), f"{table_dir}/changes", parts, ("date",))
    latest = figures.groupBy("date", "campaign_number").agg(F.max_by(F.struct(columns), "delivered_on").alias("row")).select("row.*")
    append_runs(latest.select(columns), f"{table_dir}/daily", parts, ("date",))


def daily_costs(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current cost and number of rows per date and campaign."""
    return read_latest(spark, f"{table_dir}/daily", CHANGE_SCHEMA, "date").selectExpr("date", "campaign_number", *_TOTALS)


def cost_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per delivery, date and campaign the cost before and after it. A
    delivery that came in several batches has the figures of the last one."""
    rows = read_runs(spark, f"{table_dir}/changes", CHANGE_SCHEMA)
    newest = rows.groupBy("delivered_on", "date", "campaign_number").agg(
        F.max_by(F.struct("previous_cost", "previous_count", "added_cost", "added_count"), RUN).alias("row")
    )
    return newest.select("delivered_on", "date", "campaign_number", "row.*").selectExpr(
        "delivered_on", "date", "campaign_number", "previous_cost", *_TOTALS
    )


def run_cost_change_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    year: int = DEFAULT_YEAR,
    max_files_per_trigger: int | None = None,
) -> None:
    """Apply every ad file that arrived under ``source`` since the last run.
    Files must arrive in the order of their delivery."""
    (
        read_stream(spark, source, AD_ROW_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: apply_batch(batch, f"{batch_id:020d}", table_dir, year))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def daily_cost_change_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which daily campaign costs each delivery changed, and from what."""
    run = new_run_dir(spark, "daily_cost_change_feed")
    run_cost_change_stream(spark, table_path(tables_dir, "ad_performance"), f"{run}/tables", f"{run}/checkpoint")
    return cost_changes(spark, f"{run}/tables")


DAILY_COST_CHANGE_FEED_SQL = AD_ROWS_CTE + """, delivered AS (
  SELECT CAST(received_at AS DATE) AS delivered_on, date, campaign_number, coalesce(sum(cost), 0.0) AS c, count(*) AS n
  FROM ad_rows WHERE date IS NOT NULL AND campaign_number IS NOT NULL GROUP BY ALL
)
SELECT delivered_on, date, campaign_number,
  sum(c) OVER (k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_cost,
  sum(c) OVER (k ROWS UNBOUNDED PRECEDING) AS cost,
  CAST(sum(n) OVER (k ROWS UNBOUNDED PRECEDING) AS BIGINT) AS usage_count
FROM delivered WINDOW k AS (PARTITION BY date, campaign_number ORDER BY delivered_on)
"""
