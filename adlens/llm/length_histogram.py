"""Exact token counts for every context limit from one length histogram.

Documents are counted by encoded length. Sums from the longest length
downwards then answer, for any context limit, how many documents exceed it
and how many tokens remain when every document is cut there; sums from the
shortest upwards give quantiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.corpus import documents, id_and_text
from adlens.llm.token_ids import ID_BYTES, encoder

#: Context limits in common use, answered whether or not a document has that length.
CONTEXT_LIMITS = tuple(1 << power for power in range(9, 21))


def encoded_lengths(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document; 0 for a NULL or empty text."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = encoder(tokenizer_dir).encode
        for batch in batches:
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "n_tokens": [len(ids_of(text)) // ID_BYTES for text in batch["text"]]}
            )

    return id_and_text(docs).mapInPandas(measure, "doc_id long, n_tokens long")


def length_histogram(lengths: DataFrame, limits: Iterable[int] = ()) -> DataFrame:
    """One row per distinct length and per limit, with what a context limit of that length gives.

    ``n_docs`` and ``n_tokens`` are the documents of exactly this length and
    their tokens; ``docs_above`` the documents a limit of this length cuts;
    ``tokens_kept`` the tokens left once all are cut there; ``quantile`` the
    share of documents of at most this length, NULL if there are none at all.
    A limit that no document has as its length is a row with ``n_docs`` 0.
    The windows run over distinct lengths, not over documents.
    """
    asked = lengths.sparkSession.createDataFrame([(n, 0) for n in limits], "length long, n_docs long")
    counts = (
        lengths.groupBy(F.col("n_tokens").alias("length"))
        .agg(F.count(F.lit(1)).alias("n_docs"))
        .unionByName(asked)
        .groupBy("length")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    counts = counts.withColumn("n_tokens", F.col("length") * F.col("n_docs"))
    upwards = Window.orderBy("length")
    beyond = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.withColumn("docs_above", F.coalesce(F.sum("n_docs").over(beyond), F.lit(0)))
        .withColumn("docs_to_here", F.sum("n_docs").over(upwards))
        .withColumn("tokens_kept", F.sum("n_tokens").over(upwards) + F.col("length") * F.col("docs_above"))
        .withColumn("quantile", F.try_divide("docs_to_here", F.col("docs_to_here") + F.col("docs_above")))
        .drop("docs_to_here")
    )


def token_length_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token length histogram of all documents, with the usual context limits."""
    return length_histogram(encoded_lengths(documents(spark, tables_dir)), CONTEXT_LIMITS)
