"""Streaming jobs: daily ad metrics, monthly usage, request validity and
session issue.

Aggregating streams run in ``complete`` mode: the state is one row per
(date, campaign), bounded by the calendar span times the campaigns, not
by the row count, and every micro-batch emits the whole state. Each
emitted state is written as a new snapshot version named after its batch
id, so a replayed batch writes an equal version and readers always see a
complete table. Row-level streams use the file sink, whose own commit log
makes each row appear exactly once even when a batch is replayed.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from adlens.functions.dates import DEFAULT_YEAR
from adlens.functions.times import utc_date
from adlens.operators import aggregates as agg
from adlens.operators import sessions as S
from adlens.operators.derive import with_date, with_date_and_romi
from adlens.operators.materialize import reuse
from adlens.schema import AD_COLUMNS, AD_ROW_SCHEMA, LOGIN_EVENT_SCHEMA, PAGE_REQUEST_SCHEMA
from adlens.sources.snapshots import read_snapshot
from adlens.sources.tables import normalise_ad_rows


def file_glob(path: str) -> str:
    """A source path the file stream source accepts.

    The stream source lists folders; a single file is turned into a glob
    that matches exactly that file."""
    if path.endswith("/") or not os.path.splitext(path)[1]:
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(file_glob(path))


def _write_state_version(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    version = f"{table_dir.rstrip('/')}/v={batch_id:020d}-{uuid.uuid4().hex[:8]}"
    batch.write.mode("errorifexists").parquet(version)


def daily_state(ads: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The streaming aggregate behind both ad streams: per (date, campaign)
    the row count and the sums needed for cost and mean ratio."""
    rows = with_date_and_romi(normalise_ad_rows(ads), year).where(
        F.col("date").isNotNull() & F.col("campaign_number").isNotNull()
    )
    return agg.daily_summary(rows)


def daily_metrics(state: DataFrame) -> DataFrame:
    """Daily cost, row count and mean ratio from the daily state."""
    return state.select(
        "date",
        "campaign_number",
        F.col("cost_sum").alias("cost"),
        F.col("rows").alias("usage_count"),
        agg.mean_of(F.col("romi_sum"), F.col("romi_count")).alias("avg_romi"),
    )


def monthly_usage_from_state(state: DataFrame) -> DataFrame:
    """Monthly usage (summed rows, mean of daily means) from the state."""
    daily = agg.daily_usage(state)
    return agg.monthly_usage(daily).select("month", "campaign_number", "usage_count", "avg_romi")


def delivered_cost_state(ads: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Cost per campaign, date and UTC day of delivery."""
    rows = with_date(normalise_ad_rows(ads), year).where(
        F.col("date").isNotNull() & F.col("campaign_number").isNotNull()
    )
    return rows.groupBy("campaign_number", "date", utc_date("received_at").alias("received_on")).agg(
        agg.sum0_double("cost").alias("cost")
    )


def start_ad_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    shape=daily_metrics,
    year: int = DEFAULT_YEAR,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    state_of=daily_state,
) -> StreamingQuery:
    """Start the ad stream and return the running query.

    ``state_of`` aggregates the ad rows. Each micro-batch's complete state is reshaped by ``shape`` and written
    as a new version of the table at ``table_dir``. ``trigger`` takes the
    keyword form of ``DataStreamWriter.trigger`` (default: process what is
    available now, then stop). A restart with the same checkpoint resumes
    after the last committed batch."""
    ads = read_stream(spark, source, AD_ROW_SCHEMA, max_files_per_trigger).select(*AD_COLUMNS)
    state = state_of(ads, year)

    def emit(batch: DataFrame, batch_id: int) -> None:
        _write_state_version(shape(batch), batch_id, table_dir)

    return (
        state.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(emit)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_ad_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    shape=daily_metrics,
    year: int = DEFAULT_YEAR,
    max_files_per_trigger: int | None = None,
    state_of=daily_state,
) -> None:
    """Process every ad file available under ``source`` and stop.
    Rerunning with the same checkpoint picks up only files that arrived
    since."""
    start_ad_stream(
        spark, source, table_dir, checkpoint_dir, shape, year, max_files_per_trigger,
        state_of=state_of,
    ).awaitTermination()


def run_request_validity_stream(
    spark: SparkSession,
    source: str,
    sessions: DataFrame,
    logouts: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Mark requests as they arrive against the complete session store and
    logout log (a stream-static join on session id), appending each
    decided row to the table once.

    The per-session bounds (store joined with first logouts) are
    materialised once per run, so each micro-batch joins against a
    checkpointed table instead of re-reading the store and the logouts."""
    requests = read_stream(spark, source, PAGE_REQUEST_SCHEMA, max_files_per_trigger)
    bounds = reuse(S.session_bounds(sessions, logouts))
    marked = S.join_sessions(requests, bounds).withColumn("is_valid", S.valid_at(F.col("ts")))
    query = (
        marked.select("request_id", "session_id", "page", "ts", "is_valid")
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_login_session_stream(
    spark: SparkSession,
    source: str,
    store_dir: str,
    checkpoint_dir: str,
    ttl: dt.timedelta = S.DEFAULT_TTL,
    max_files_per_trigger: int | None = None,
) -> None:
    """Issue a session per login as logins arrive and append it to the
    session store exactly once."""
    logins = read_stream(spark, source, LOGIN_EVENT_SCHEMA, max_files_per_trigger)
    query = (
        S.issue_sessions(logins, ttl)
        .writeStream.format("parquet")
        .option("path", store_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_table_version(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete version written by an aggregating stream."""
    return read_snapshot(spark, table_dir)
