"""adlens: advertising-performance analytics and session-log checks on Spark.

The package turns delivered ad report rows into the tables behind a
campaign dashboard (daily cost series, monthly cost per conversion, usage,
placement and engagement breakdowns, rankings and forest feature
importances) and applies the login module's session rules to whole event
logs. Every job is a composition of DataFrame, MLlib and Structured
Streaming operations, so Catalyst plans it and the cluster runs it.

Layout:
    functions/  Column expressions (guarded ratio, calendar dates, labels).
    sources/    Declared schemas, table readers, CSV and JDBC connectors,
                versioned table snapshots.
    operators/  DataFrame -> DataFrame building blocks (aggregates,
                calendars, ordering, session rules, interval sweeps,
                sketches, the forest model).
    plans/      The named jobs: each takes (spark, tables_dir) and returns
                a DataFrame.
    reports     The six dashboard reports as DataFrame -> DataFrame
                functions, for ad rows from any source.
    streaming/  Incremental versions of the daily metrics, request
                validity and session issue jobs.

``python -m adlens JOB TABLES_DIR OUT_DIR`` runs one job and writes its
result as Parquet.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
