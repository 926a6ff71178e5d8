"""The best documents for each of a set of texts, by weighted common terms.

The terms are dealt to a few owners. Items travel in bundles from owner to
owner; an item carries the scores that documents have so far, and each
owner adds what its terms contribute. After the last one every bundle holds
full scores and picks the best. Documents are cut into slices with a bundle
each, so no task holds the scores of all documents.

Scores are whole numbers: they don't depend on the order of the additions,
and ties are real ties. A document leaves its item's scores once the terms
still to come could not bring it among the best of its slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.corpus import documents, id_and_text, steps
from adlens.llm.word_hashes import Words
from adlens.operators.materialize import reuse
from adlens.sources.tables import read_table

BEST = 10
OWNERS = 4
#: Documents per slice and items per bundle.
SLICE, BUNDLE = 4096, 256
#: Size of the table that tells most other terms from those of the items.
_FILTER = 1 << 22
#: No term contributes more than its weight times this.
_MOST = 1_000_000


def _terms(texts: list[str]) -> Iterator[np.ndarray]:
    """Hashes of each text's terms, repeats included."""
    words = Words(texts, letters_only=True, digits=True)
    hashes = words.hashes.view(np.int64)
    return (hashes[a:b] for a, b in zip(words.first, words.first[1:]))


def item_terms(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """How many ``times`` each term occurs in each item."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, terms in zip(batch["doc_id"], _terms(batch["text"].tolist())):
                term, times = np.unique(terms, return_counts=True)
                yield pd.DataFrame({"item_id": item, "term": term, "times": times})

    given = id_and_text(items, id_col, text_col).where("doc_id IS NOT NULL").distinct()
    counts = given.mapInPandas(count, "item_id long, term long, times long")
    return counts.groupBy("item_id", "term").agg(F.sum("times").alias("times"))


def postings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per document and owner the terms that items have too (and a few
    others with a similar hash), with their number of occurrences.

    ``n`` counts all terms of the document; documents without any are left
    out. ``slice`` and ``place`` number the documents.
    """
    has = np.zeros(_FILTER, bool)
    has[wanted.select(F.pmod("term", F.lit(_FILTER)).alias("at")).distinct().toPandas()["at"]] = True  # _FILTER rows at most
    sent = docs.sparkSession.sparkContext.broadcast(has)

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, rows = batch["text"].tolist(), []
            names = batch[["slice", "place", "doc_id"]].to_numpy()
            for start, end in steps(texts):
                for name, terms in zip(names[start:end], _terms(texts[start:end])):
                    if len(terms):
                        term, times = np.unique(terms[sent.value[terms & (_FILTER - 1)]], return_counts=True)
                        mine = term % OWNERS
                        rows += [(*name, len(terms), o, term[mine == o], times[mine == o]) for o in range(OWNERS)]
            yield pd.DataFrame(rows, columns=["slice", "place", "doc_id", "n", "owner", "terms", "times"])

    row = F.monotonically_increasing_id()
    numbered = id_and_text(docs).select(
        F.shiftright(row, SLICE.bit_length() - 1).alias("slice"), (row % SLICE).alias("place"),
        F.col("doc_id").cast("string").alias("doc_id"), "text",
    )
    return numbered.mapInPandas(
        post, "slice long, place long, doc_id string, n long, owner int, terms array<long>, times array<long>"
    )


def _add(bundle: pd.DataFrame, posted: pd.DataFrame, owner: int, docs: int, length: int, best: int) -> pd.DataFrame:
    """The bundle with this owner's contributions added to its scores."""
    sizes = posted["terms"].map(len).to_numpy(np.int64)
    joined = lambda column: np.concatenate([np.empty(0, np.int64), *posted[column]])
    terms, times = joined("terms"), joined("times")
    place, n = (np.repeat(posted[c].to_numpy(np.int64), sizes) for c in ("place", "n"))
    share = (1_000_000_000 * times) // (1000 * times + 8 * (25 + 75 * n * docs // length))
    order = np.argsort(terms, kind="stable")
    terms, place, share = terms[order], place[order], share[order]

    places, scores = [], []
    for row in bundle.itertuples():
        total = np.zeros(SLICE, np.int64)
        total[np.frombuffer(row.places, np.uint16)] = np.frombuffer(row.scores, np.int64)
        mine = row.terms % OWNERS == owner
        starts, ends = (np.searchsorted(terms, row.terms[mine], side) for side in ("left", "right"))
        for weight, start, end in zip(row.weights[mine], starts, ends):
            total[place[start:end]] += weight * share[start:end]
        to_come = row.weights[row.terms % OWNERS > owner].sum() * _MOST
        least = np.partition(total, -best)[-best] - to_come
        left = np.flatnonzero(total >= max(least, 1))
        places.append(left.astype(np.uint16).tobytes())
        scores.append(total[left].tobytes())
    return bundle.assign(places=places, scores=scores)


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """For each item the ``best`` documents with a score above 0, by
    ``rank`` from 1; equal scores are ranked by doc_id.

    Equal rows of ``items`` count once, different texts of one item_id count
    as one text, and items without an id are left out. Items without terms,
    or whose terms no document has, give no rows. Each row of ``docs``
    counts as a document, repeated rows too. Empty tables give an empty
    result.
    """
    queries = reuse(item_terms(items))
    posted = reuse(postings(docs, queries))
    n_docs, length = posted.where("owner = 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    n_items = queries.select("item_id").distinct().count()

    holding = posted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    bundles = max(1, -(-n_items // BUNDLE))
    every_bundle = F.explode(F.sequence(F.lit(0), F.lit(bundles - 1)))
    weighed = (
        queries.join(holding, "term")
        .groupBy("item_id")
        .agg(F.collect_list(F.struct("term", (weight * F.col("times")).alias("weight"))).alias("terms"))
        .select(
            F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int").alias("bundle"), "item_id",
            F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights"),
            F.lit(b"").alias("places"), F.lit(b"").alias("scores"),
        )
    )
    travelling = posted.select("slice").distinct().select("slice", every_bundle.alias("bundle")).join(reuse(weighed), "bundle")
    carried = "bundle int, slice long, item_id long, terms array<long>, weights array<long>, places binary, scores binary"
    columns = [c.split()[0] for c in carried.split(", ")]

    def adding(owner: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
        return lambda bundle, theirs: _add(bundle, theirs, owner, n_docs, length, best)

    for owner in range(OWNERS):
        own = posted.where(F.col("owner") == owner).select(
            F.col("slice").alias("to_slice"), every_bundle.alias("to_bundle"), "place", "n", "terms", "times"
        )
        bundled = travelling.select(columns).groupBy("slice", "bundle")
        travelling = bundled.cogroup(own.groupBy("to_slice", "to_bundle")).applyInPandas(adding(owner), carried)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                place, score = np.frombuffer(row.places, np.uint16), np.frombuffer(row.scores, np.int64)
                yield pd.DataFrame({"slice": row.slice, "item_id": row.item_id, "place": place.astype(np.int64), "score": score})

    names = posted.where("owner = 0").select("slice", "place", F.col("doc_id").cast("long").alias("doc_id"))
    found = travelling.select("slice", "item_id", "places", "scores").mapInPandas(scored, "slice long, item_id long, place long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        found.join(names, ["slice", "place"])
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= best)
        .select("item_id", "rank", "doc_id", "score")
    )


def ranked_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
