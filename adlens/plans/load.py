"""Loading delivered ad rows into a clean table.

The clean load reads the raw rows with a declared schema (failing when a
required column is missing), turns NaN and the text tokens ``NA``,
``NaN`` and ``null`` into NULL, derives the calendar date and cost per
conversion, and splits the rows by whether they have a date. One scan
writes both outputs, as the ``status=clean`` and ``status=quarantine``
partitions of one load table; the quarantined rows carry the reason.

The incremental form runs the same rules as a file stream over a landing
folder: each run appends only rows it has not appended before, and the
file sink's commit log plus the checkpoint make a stopped run resume
where the last commit ended, without losing or repeating a row.

Deliveries can also be loaded by run id (``load_deliveries``), with a ledger
that accounts for every row, and exported CSV files as they arrive
(``append_exports``). Both may be stopped and repeated at any point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adlens.config import new_run_dir
from adlens.functions.dates import DEFAULT_YEAR
from adlens.functions.times import utc_date
from adlens.operators.derive import with_date, with_romi
from adlens.plans.ad_quality import quarantine_reason
from adlens.plans.duck_sql import AD_ROWS_CTE
from adlens.schema import AD_COLUMNS, AD_ROW_SCHEMA
from adlens.sources.csv import DELIVERY_TIME, scan_csv
from adlens.sources.runs import RUN, append_runs, ledger, read_runs
from adlens.sources.tables import normalise_ad_rows, read_table, table_path
from adlens.streaming.streams import read_stream

# Text values read as missing.
MISSING_TEXT_TOKENS = ["NA", "NaN", "null"]

CLEAN_COLUMNS = [*AD_COLUMNS, "date", "romi"]
CLEAN = "clean"
QUARANTINE = "quarantine"


def null_text_tokens(df: DataFrame) -> DataFrame:
    """The missing-value tokens become NULL in every text column; all other
    text is kept byte for byte."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns(
        {c: F.when(~F.col(c).isin(MISSING_TEXT_TOKENS), F.col(c)) for c in text}
    )


def classify(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Normalised rows with ``date``, ``romi``, ``reason`` (NULL when the
    row has a date) and ``status`` (clean or quarantine)."""
    rows = with_romi(with_date(null_text_tokens(normalise_ad_rows(raw)), year))
    return rows.withColumn("reason", quarantine_reason(year, F.col("date"))).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    )


def load_clean(raw: DataFrame, table_dir: str, year: int = DEFAULT_YEAR) -> None:
    """Write the classified rows once, partitioned by status."""
    classify(raw, year).select(*CLEAN_COLUMNS, "reason", "status").write.mode(
        "errorifexists"
    ).partitionBy("status").parquet(table_dir)


def _read_classified(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as written; a declared schema, since a load without rows
    leaves no file to take one from."""
    columns = classify(spark.createDataFrame([], AD_ROW_SCHEMA)).select(*CLEAN_COLUMNS, "reason", "status")
    return spark.read.schema(columns.schema).parquet(table_dir)


def clean_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean table: rows with a date (partition pruning skips the rest)."""
    return _read_classified(spark, table_dir).where(F.col("status") == CLEAN).select(*CLEAN_COLUMNS)


def quarantined_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quarantine: rows without a date, with the reason."""
    return (
        _read_classified(spark, table_dir)
        .where(F.col("status") == QUARANTINE)
        .select(*AD_COLUMNS, "reason")
    )


def ads_load_clean_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Load the raw ad rows into a fresh clean table and quarantine;
    returns the clean table."""
    raw = read_table(spark, tables_dir, "ad_performance", AD_ROW_SCHEMA)
    table = f"{new_run_dir(spark, 'ads_load_clean')}/load"
    load_clean(raw, table, year)
    return clean_rows(spark, table)


ADS_LOAD_CLEAN_SQL = AD_ROWS_CTE + """
SELECT
  CASE WHEN month IN ('NA', 'NaN', 'null') THEN NULL ELSE month END AS month,
  day,
  CASE WHEN campaign_number IN ('NA', 'NaN', 'null') THEN NULL ELSE campaign_number END
    AS campaign_number,
  CASE WHEN user_engagement IN ('NA', 'NaN', 'null') THEN NULL ELSE user_engagement END
    AS user_engagement,
  CASE WHEN banner IN ('NA', 'NaN', 'null') THEN NULL ELSE banner END AS banner,
  CASE WHEN placement IN ('NA', 'NaN', 'null') THEN NULL ELSE placement END AS placement,
  displays, cost, clicks, revenue, post_click_conversions, post_click_sales_amount,
  received_at, date, romi
FROM ad_rows WHERE date IS NOT NULL
"""


def start_deliveries(
    spark: SparkSession,
    landing: str,
    table_dir: str,
    checkpoint_dir: str,
    year: int = DEFAULT_YEAR,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start classifying delivery files from ``landing`` into the load
    table (clean and quarantine partitions) and return the running query.
    The file sink commits each batch's files once; the checkpoint records
    which delivery files are done."""
    raw = read_stream(spark, landing, AD_ROW_SCHEMA, max_files_per_trigger).select(*AD_COLUMNS)
    return (
        classify(raw, year)
        .select(*CLEAN_COLUMNS, "reason", "status")
        .writeStream.format("parquet")
        .partitionBy("status")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def append_deliveries(
    spark: SparkSession,
    landing: str,
    table_dir: str,
    checkpoint_dir: str,
    year: int = DEFAULT_YEAR,
    max_files_per_trigger: int | None = None,
) -> None:
    """One incremental run: classify every delivery file that arrived in
    ``landing`` since the last committed run, append it, then stop."""
    start_deliveries(
        spark, landing, table_dir, checkpoint_dir, year, max_files_per_trigger
    ).awaitTermination()


def ads_incremental_append_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One incremental run over the ad rows delivered so far; returns the
    clean table. Later runs with the same table and checkpoint append
    only newly delivered files."""
    run = new_run_dir(spark, "ads_incremental_append")
    append_deliveries(spark, table_path(tables_dir, "ad_performance"), f"{run}/load", f"{run}/checkpoint", year)
    return clean_rows(spark, f"{run}/load")


# --- loading by run id -------------------------------------------------------

RUN_FIGURES = ["received", "appended", "quarantined", "cost"]


def _run_figures() -> dict[str, Column]:
    clean = F.col("status") == CLEAN
    cost = F.coalesce(F.sum(F.when(clean, F.col("cost"))), F.lit(0.0))
    return dict(zip(RUN_FIGURES, [F.count(F.lit(1)), F.count_if(clean), F.count_if(~clean), cost]))


def _append_classified(raw: DataFrame, run_id: Column, table_dir: str, year: int) -> None:
    rows = classify(raw, year).select(run_id.alias(RUN), *CLEAN_COLUMNS, "reason", "status")
    append_runs(rows, table_dir, _run_figures(), ("status",))


def loaded_rows(spark: SparkSession, table_dir: str, run_type: str = "date") -> DataFrame:
    """All rows loaded by run id, with their ``status`` (clean or
    quarantine) and, in the quarantine, the ``reason``."""
    columns = classify(spark.createDataFrame([], AD_ROW_SCHEMA)).select(
        F.lit(None).cast(run_type).alias(RUN), *CLEAN_COLUMNS, "reason", "status"
    )
    return read_runs(spark, table_dir, columns.schema)


def load_deliveries(raw: DataFrame, table_dir: str, year: int = DEFAULT_YEAR) -> None:
    """Load each UTC day's delivery under that date as its run id: dated
    rows to the clean part of the table, all others to the quarantine.
    Deliveries that the table holds already are skipped."""
    _append_classified(raw, utc_date(DELIVERY_TIME), table_dir, year)


def delivery_ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per delivery the rows received, appended and quarantined, and the
    cost of the appended ones."""
    found = ledger(spark, table_dir)
    columns = f"{RUN} date, received bigint, appended bigint, quarantined bigint, cost double"
    return spark.createDataFrame([], columns) if found is None else found.select(RUN, *RUN_FIGURES)


def ads_delivery_ledger_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Load every day's delivery under its own run id into a fresh table and
    return the ledger that accounts for every row received."""
    table = f"{new_run_dir(spark, 'ads_delivery_ledger')}/load"
    load_deliveries(read_table(spark, tables_dir, "ad_performance", AD_ROW_SCHEMA), table, year)
    return delivery_ledger(spark, table)


ADS_DELIVERY_LEDGER_SQL = AD_ROWS_CTE + """
SELECT CAST(received_at AS DATE) AS run_id, count(*) AS received, count(date) AS appended,
  count(*) - count(date) AS quarantined,
  coalesce(sum(cost) FILTER (WHERE date IS NOT NULL), 0.0) AS cost
FROM ad_rows GROUP BY ALL
"""


# --- exported CSV files ------------------------------------------------------

EXPORT_COLUMNS = [c for c in CLEAN_COLUMNS if c != DELIVERY_TIME]
# What Spark's binary file source returns; only the path is read.
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def load_exports(spark: SparkSession, files: str | list[str], table_dir: str, run_id: str, year: int = DEFAULT_YEAR) -> None:
    """Load exported CSV files as one run: dated rows to the clean part of
    the table, all others to the quarantine. A file that lacks one of the
    twelve columns fails the run."""
    _append_classified(scan_csv(spark, files, AD_ROW_SCHEMA), F.lit(run_id), table_dir, year)


def append_exports(
    spark: SparkSession,
    landing: str,
    table_dir: str,
    checkpoint_dir: str,
    year: int = DEFAULT_YEAR,
    max_files_per_trigger: int | None = None,
) -> None:
    """Load every CSV file that arrived in ``landing`` since the last run.

    The stream follows the files and not their lines, since each file has a
    header of its own. A batch is one run of the table: if it is replayed
    after a stop, its rows still count once.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        files = [r["path"] for r in batch.collect()]
        if files:
            load_exports(spark, files, table_dir, f"{batch_id:020d}", year)

    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    (
        reader.load(landing)
        .select("path")
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def exported_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The dated rows loaded from exports."""
    return loaded_rows(spark, table_dir, "string").where(F.col("status") == CLEAN).select(*EXPORT_COLUMNS)
