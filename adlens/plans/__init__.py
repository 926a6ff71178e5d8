"""Named jobs. Each ``*_job(spark, tables_dir, ...)`` reads the tables it
needs from ``tables_dir`` (one Parquet file per table) and returns the
result as a DataFrame; the reusable DataFrame-level logic lives in
``adlens.operators``."""
