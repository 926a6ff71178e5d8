"""Approximate summaries for data too large to show row by row.

Quantiles use Spark's mergeable quantile summary (``percentile_approx``)
and distinct counts use HyperLogLog sketches (``hll_sketch_agg``): both
are partial aggregates, so each task builds a small sketch per group and
only sketches cross the shuffle, however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.times import utc_date
from adlens.operators.derive import with_romi
from adlens.plans.ad_reports import placement_ratio_points_job
from adlens.plans.session_reports import marked_requests
from adlens.schema import AD_ROW_SCHEMA
from adlens.sources.tables import ad_rows, normalise_ad_rows, read_table

# Quantile summary accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000
# HyperLogLog register count is 2**HLL_LG_K (about 0.8% relative error).
HLL_LG_K = 14
QUANTILES = [0.25, 0.5, 0.75, 0.95]


def approx_distinct(col: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Approximate distinct count of ``col`` from a HyperLogLog sketch.

    Small sets are counted exactly: the sketch keeps individual hashes
    until it fills up."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def placement_ratio_quantiles(points: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate quartiles and 95th percentile of
    the ratio per placement."""
    q = F.percentile_approx("romi", QUANTILES, accuracy)
    return (
        points.groupBy("placement")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "placement",
            "rows",
            *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
        )
    )


def placement_ratio_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The placement scatter summarised: quantiles of cost per conversion
    per placement."""
    return placement_ratio_quantiles(placement_ratio_points_job(spark, tables_dir))


def campaign_distinct_placements_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct placements each campaign ran on."""
    rows = ad_rows(spark, tables_dir).where(
        F.col("campaign_number").isNotNull() & F.col("placement").isNotNull()
    )
    # The sketch skips empty texts; with a character in front they count too.
    rows = rows.select("campaign_number", F.concat(F.lit("_"), "placement").alias("placement"))
    return rows.groupBy("campaign_number").agg(approx_distinct("placement").alias("placements"))


def daily_active_users_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct accounts with a valid request per UTC day."""
    return (
        marked_requests(spark, tables_dir)
        .where(F.col("is_valid"))
        .groupBy(utc_date("ts").alias("day"))
        .agg(approx_distinct("user_id").alias("active_users"))
    )


def placement_points_sample_job(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A Bernoulli sample of the placement scatter points: each point is
    kept independently with probability ``fraction``. The draw hashes the
    seed with the row's file and place in it, so the same seed on the same
    input returns the same rows however the files are split."""
    rows = read_table(spark, tables_dir, "ad_performance", AD_ROW_SCHEMA)
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 40))
    kept = normalise_ad_rows(rows.where(draw < int(fraction * (1 << 40))))
    return with_romi(kept).select("placement", "romi").dropna(how="any", subset=["placement", "romi"])
