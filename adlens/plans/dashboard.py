"""One refresh of every dashboard table.

The ad rows are read once and staged as a Parquet table. The daily
summary is built once from the staged rows and checkpointed; the cost
report and the usage report derive from it, while the row-level reports
(placement points, engagement conversions, the above-threshold ranking and
the forest) read the staged copy, each only the columns it needs. Each
report is written as a new snapshot of its table, visible only once
completely written, so a failed refresh leaves the previous version in
view. The staged copy, which this run made, is removed once every table
is written. The result is a manifest with the row count of each written
table, also written as the ``_manifest`` table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adlens.config import new_run_dir
from adlens.operators import aggregates as agg
from adlens.operators.derive import with_date_and_romi, with_romi
from adlens.operators.materialize import reuse
from adlens.plans import ad_reports, model_reports
from adlens.schema import AD_COLUMNS, AD_ROW_SCHEMA
from adlens.sources.snapshots import write_snapshot
from adlens.sources.tables import normalise_ad_rows, read_table


def _reports(spark: SparkSession, rows: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the six dashboard tables from the staged rows."""
    summary = reuse(agg.daily_summary(with_date_and_romi(rows)))
    return {
        "cost_and_ratio": lambda: ad_reports.cost_report(spark, summary),
        "usage": lambda: agg.monthly_usage(agg.daily_usage(summary)).select(
            "month", "campaign_number", "usage_count", "avg_romi"
        ),
        "placement_points": lambda: with_romi(rows)
        .select("placement", "romi")
        .dropna(how="any", subset=["placement", "romi"]),
        "engagement_conversions": lambda: agg.engagement_conversions(rows),
        "above_threshold": lambda: ad_reports.above_threshold_ranking(with_romi(rows)),
        "top_features": lambda: model_reports.top_features(spark, rows),
    }


REPORT_NAMES = [
    "cost_and_ratio",
    "usage",
    "placement_points",
    "engagement_conversions",
    "above_threshold",
    "top_features",
]


def refresh_dashboard(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Build and write every dashboard table under ``out_dir`` from a
    single read of ``ad_performance``; returns (report, row_count)."""
    root = out_dir.rstrip("/")
    staging_run = f"{root}/_staging/run-{uuid.uuid4().hex[:12]}"
    staging = f"{staging_run}/ad_performance"
    manifest = []
    try:
        read_table(spark, tables_dir, "ad_performance", AD_ROW_SCHEMA).write.mode(
            "errorifexists"
        ).parquet(staging)
        rows = normalise_ad_rows(spark.read.schema(AD_ROW_SCHEMA).parquet(staging)).select(*AD_COLUMNS)
        builders = _reports(spark, rows)
        for name in REPORT_NAMES:
            path = write_snapshot(builders[name](), f"{root}/{name}")
            manifest.append((name, spark.read.parquet(path).count()))
    finally:
        _remove_own_folder(spark, staging_run)
    result = spark.createDataFrame(manifest, "report string, row_count bigint")
    write_snapshot(result.coalesce(1), f"{root}/_manifest")
    return result


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete the staging folder this run created, once every table that
    reads it has been written or the run has failed."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def dashboard_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh all dashboard tables into a fresh folder under the shared
    folder and return the manifest."""
    return refresh_dashboard(spark, tables_dir, f"{new_run_dir(spark, 'dashboard')}/tables")


# The job each dashboard table must equal, with default parameters.
EQUIVALENT_JOBS = {
    "cost_and_ratio": ad_reports.cost_and_ratio_report_job,
    "usage": ad_reports.monthly_usage_report_job,
    "placement_points": ad_reports.placement_ratio_points_job,
    "engagement_conversions": ad_reports.engagement_conversions_report_job,
    "above_threshold": ad_reports.above_threshold_ranking_job,
    "top_features": model_reports.top_feature_importances_job,
}
