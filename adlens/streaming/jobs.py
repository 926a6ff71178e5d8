"""The streaming jobs run over a table folder: each processes every file
available now into a fresh table under the shared folder and returns the
table as read back. The same functions in ``streams`` run continuously or
on a schedule against a landing folder, with a stable checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.config import new_run_dir
from adlens.plans.budgets import budget_exhaustion
from adlens.plans.duck_sql import AD_ROWS_CTE
from adlens.schema import AD_ROW_SCHEMA
from adlens.sources.snapshots import latest_snapshot
from adlens.sources.tables import read_table, table_path
from adlens.streaming import streams

DAILY_METRICS_SCHEMA = (
    "date date, campaign_number string, cost double, usage_count bigint, avg_romi double"
)
MONTHLY_USAGE_SCHEMA = "month string, campaign_number string, usage_count bigint, avg_romi double"


def _aggregate_job(spark: SparkSession, tables_dir: str, name: str, shape, schema: str) -> DataFrame:
    run = new_run_dir(spark, name)
    table = f"{run}/table"
    streams.run_ad_stream(
        spark, table_path(tables_dir, "ad_performance"), table, f"{run}/checkpoint", shape
    )
    if latest_snapshot(spark, table) is None:
        return spark.createDataFrame([], schema)
    return streams.read_table_version(spark, table)


def ads_stream_daily_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cost, rows and mean cost per conversion per campaign, kept
    current by a stream over the ad rows."""
    return _aggregate_job(
        spark, tables_dir, "ads_stream_daily_metrics", streams.daily_metrics, DAILY_METRICS_SCHEMA
    )


def ads_stream_monthly_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly usage per campaign, kept current by a stream over the ad rows."""
    return _aggregate_job(
        spark,
        tables_dir,
        "ads_stream_monthly_usage",
        streams.monthly_usage_from_state,
        MONTHLY_USAGE_SCHEMA,
    )


def budget_overspend_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's spend against its whole budget, and the delivery day
    on which the budget ran out, kept current by a stream over the ad rows."""
    run = new_run_dir(spark, "budget_overspend_stream")
    table, lines = f"{run}/table", read_table(spark, tables_dir, "campaign_budgets")

    def against_budgets(costs: DataFrame) -> DataFrame:
        return budget_exhaustion(costs, lines)

    streams.run_ad_stream(
        spark, table_path(tables_dir, "ad_performance"), table, f"{run}/checkpoint", against_budgets,
        state_of=streams.delivered_cost_state,
    )
    if latest_snapshot(spark, table) is None:
        return against_budgets(streams.delivered_cost_state(spark.createDataFrame([], AD_ROW_SCHEMA)))
    return streams.read_table_version(spark, table)


def request_stream_validity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page requests marked valid or invalid as they stream in."""
    run = new_run_dir(spark, "request_stream_validity")
    streams.run_request_validity_stream(
        spark,
        table_path(tables_dir, "page_requests"),
        read_table(spark, tables_dir, "auth_sessions"),
        read_table(spark, tables_dir, "logout_events"),
        f"{run}/table",
        f"{run}/checkpoint",
    )
    return spark.read.parquet(f"{run}/table")


def login_stream_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions issued from a stream of logins, appended to the store once."""
    run = new_run_dir(spark, "login_stream_sessions")
    streams.run_login_session_stream(
        spark, table_path(tables_dir, "login_events"), f"{run}/session_store", f"{run}/checkpoint"
    )
    return spark.read.parquet(f"{run}/session_store")


ADS_STREAM_DAILY_METRICS_SQL = AD_ROWS_CTE + """
SELECT date, campaign_number, coalesce(sum(cost), 0.0) AS cost, count(*) AS usage_count,
  avg(romi) AS avg_romi
FROM ad_rows WHERE date IS NOT NULL AND campaign_number IS NOT NULL
GROUP BY date, campaign_number
"""
