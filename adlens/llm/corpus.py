"""Reading text tables and cutting them into batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.joins import broadcast_if_small
from adlens.operators.materialize import reuse
from adlens.sources.tables import read_table

#: Text handled in one vectorised step; a longer text is a step of its own.
STEP_CHARS = 1 << 20
_OUT_ROWS = 10_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table."""
    return read_table(spark, tables_dir, "documents")


def id_and_text(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, a NULL text read as empty. Other columns
    are dropped here, so none of their names can clash with an operator's."""
    return df.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def steps(texts: list[str], max_chars: int = STEP_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose texts hold about ``max_chars`` at most."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > max_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of rows that are sorted by ``keys``, one at a time."""
    left = pd.DataFrame()
    for batch in batches:
        rows = pd.concat([left, batch], ignore_index=True) if len(left) else batch
        values = rows[keys].to_numpy()
        starts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *starts], starts):
            yield rows.iloc[start:end]
        left = rows.iloc[starts[-1] if len(starts) else 0 :]
    if len(left):
        yield left


def map_groups(df: DataFrame, keys: list[str], change: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``change`` applied to each group of rows with equal ``keys``.

    For many small groups: ``applyInPandas`` sends each one to Python by
    itself, which takes longer than the work on a few rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, rows = [], 0
        for group in _groups(batches, keys):
            done.append(change(group))
            rows += len(done[-1])
            if rows >= _OUT_ROWS:
                yield pd.concat(done)
                done, rows = [], 0
        if rows:
            yield pd.concat([part for part in done if len(part)])

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def bounded_sample(df: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """At most ``rows`` rows, picked by a hash of their key, so that the
    same table always gives the same sample."""
    return df.orderBy(F.xxhash64(key), key).limit(rows)


def sampled_texts(docs: DataFrame, rows: int) -> list[str]:
    """Texts of at most ``rows`` documents (a NULL one as empty), by id. The
    sample is drawn from the ids alone, so that no other text is sent anywhere."""
    texts = id_and_text(docs)
    ids = broadcast_if_small(reuse(bounded_sample(texts.select("doc_id"), rows).distinct()), rows)
    return texts.join(ids, "doc_id", "left_semi").sort("doc_id", "text").toPandas()["text"].tolist()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
