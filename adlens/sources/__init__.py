"""Readers and writers: Parquet tables, header CSV, JDBC, table snapshots."""

from adlens.sources.tables import (
    MissingColumnsError,
    ad_rows,
    append_table,
    normalise_ad_rows,
    read_table,
    require_columns,
    table_path,
)

__all__ = [
    "MissingColumnsError",
    "ad_rows",
    "append_table",
    "normalise_ad_rows",
    "read_table",
    "require_columns",
    "table_path",
]
