"""Cutting lineage for results that several branches of a job reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adlens.config import shared_dir


def reuse(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder.

    Used for small intermediate results (such as the daily summary) that a
    job reads several times: the fact scan runs once, and a lost executor
    re-reads the checkpoint files instead of recomputing the lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
