"""Operators for preparing text corpora at scale.

Each module holds one operator (a function from DataFrames to a
DataFrame) and a ``*_job(spark, tables_dir)`` that applies it to a whole
table with production settings. Nothing outside this package imports it.
"""
