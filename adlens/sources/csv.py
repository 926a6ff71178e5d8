"""Header CSV files, the dashboard's own input format.

Spark's CSV reader knows one null token, so every column is read as text
with the file header checked against the required names, the missing
value tokens are nulled, and only then are the declared types applied.
The casts run inside whole-stage code generation; nothing is inferred.

Exports made at different times may order their columns differently. Files
are therefore grouped by their first line and each group is read by its own
header, so that every value goes to the column that its file names.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.sources.tables import require_columns

# Column that only delivered rows carry.
DELIVERY_TIME = "received_at"

# Names that Spark gives to blank ones in a header.
_BLANK_NAME = re.compile(r"_c\d+")

# Field values read as missing in every column.
MISSING_TOKENS = ["NA", "NaN", "null", ""]

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def _same_header(spark: SparkSession, paths: str | list[str]) -> list[list[str]]:
    """The files under ``paths``, grouped by their first line: one short row
    per file reaches the driver, which lists the files for a scan anyway."""
    lines = spark.read.text(paths).select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("place")
    )
    firsts = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "place").alias("line"))
    groups = firsts.groupBy("line").agg(F.sort_array(F.collect_list("file_path")).alias("files"))
    return sorted([unquote(f) for f in r["files"]] for r in groups.collect())  # Spark returns encoded paths


# Candidate types for inference, narrowest first.
INFERRED_TYPES = [T.LongType(), T.DoubleType(), T.TimestampType()]


def _read_text(spark: SparkSession, files: list[str], multi_line: bool) -> DataFrame:
    """Files with one header as text; columns without a name are left out."""
    header = spark.read.options(**CSV_OPTIONS).csv(files[0]).columns
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    text = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line).schema(text_schema).csv(files)
    named = [c for c in header if not _BLANK_NAME.fullmatch(c)]
    return text.select(*[F.when(~F.col(c).isin(MISSING_TOKENS), F.col(c)).alias(c) for c in named])


def infer_types(text: DataFrame) -> T.StructType:
    """The narrowest of BIGINT, DOUBLE and TIMESTAMP that every non-missing
    value of a column converts to, else STRING.

    One aggregation pass counts, per column and candidate type, the values
    that do not convert; the missing-value tokens are already NULL, so a
    numeric column with ``NA`` entries stays numeric."""
    checks = [
        F.count(F.when(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull(), F.lit(1))).alias(
            f"{i}:{j}"
        )
        for i, c in enumerate(text.columns)
        for j, t in enumerate(INFERRED_TYPES)
    ]
    misses = text.agg(*checks).first()
    fields = []
    for i, c in enumerate(text.columns):
        chosen = next(
            (t for j, t in enumerate(INFERRED_TYPES) if misses[f"{i}:{j}"] == 0),
            T.StringType(),
        )
        fields.append(T.StructField(c, chosen))
    return T.StructType(fields)


def scan_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | None = None,
    required: list[str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read header CSV files under ``path`` (a file, a folder or a list).

    Columns are matched by the header of each file, so their order may
    differ between files; columns with a blank name are ignored. A file that
    lacks a required column raises ``MissingColumnsError``: with a declared
    ``schema`` (the default use) every column but the delivery time, which
    exports lack, and otherwise every column of the first file. Without a
    schema, column types are inferred from the data by ``infer_types``. The
    tokens in ``MISSING_TOKENS`` and empty fields become NULL; all other text
    keeps its case and spaces exactly. With ``multi_line``, quoted fields may
    span lines and each file is read by one task; without it, large files
    are split.
    """
    groups = _same_header(spark, path)
    texts = [_read_text(spark, files, multi_line) for files in groups]
    if not texts:
        return spark.createDataFrame([], schema or T.StructType())
    if schema is None:
        required = required or texts[0].columns
        for text, files in zip(texts, groups):
            require_columns(text.columns, required, files[0])
        schema = infer_types(reduce(DataFrame.unionByName, [t.select(*required) for t in texts]))
    return reduce(DataFrame.unionAll, [_typed(t, schema, required, files[0]) for t, files in zip(texts, groups)])


def _typed(text: DataFrame, schema: T.StructType, required: list[str] | None, path: str) -> DataFrame:
    """The declared columns of ``text``, matched by name and converted."""
    header = text.columns
    require_columns(header, required or [c for c in schema.fieldNames() if c != DELIVERY_TIME], path)
    cols = []
    for field in schema.fields:
        if field.name not in header:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(field.name)
        if not isinstance(field.dataType, T.StringType):
            value = value.cast(field.dataType)
        cols.append(value.alias(field.name))
    return text.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as header CSV that ``scan_csv`` reads back exactly.

    NULL is written as ``NA``, text is quoted when needed with doubled
    quotes, surrounding spaces are kept and timestamps are ISO 8601 UTC.
    """
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "NA")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
