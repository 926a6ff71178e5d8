"""Near-duplicate embeddings from sorted passes over random hashes.

One hash of a vector is the number of the random direction that it points
along (or against) most. Each pass concatenates several such hashes to a
key and sorts all vectors by it, so that similar vectors tend to become
neighbours, whether or not their last hashes agree. Every vector is compared
with a fixed number of neighbours, and the pairs of all passes are united to
components. The number of passes grows slowly with the table, so that a pair
at the threshold is missed equally seldom at every size.

A window holds only some partners of a vector in a large group, but all of
them are in its component. Direct links are therefore counted inside each
component, in blocks that return counts and no pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.corpus import map_groups
from adlens.llm.near_duplicates import components, local_roots
from adlens.operators.materialize import reuse
from adlens.operators.numbering import number_rows
from adlens.sources.tables import read_table

SIMILAR = 0.95
#: Neighbours after a vector in the sort order that it is compared with.
WINDOW = 128
#: Vectors on either side of a block.
BLOCK = 2048

#: Directions per hash, each with two signs, and hashes per 63-bit key.
DIRECTIONS = 64
HASHES = 9
#: How often two vectors at the threshold agree in one hash, a little less than measured.
AGREEMENT = 0.55
#: Share of pairs at the threshold that may be missed.
MISSED = 0.01

_STEP = 256


def passes_for(vectors: int, window: int = WINDOW) -> int:
    """Passes that find a pair at the threshold with a probability of
    ``1 - MISSED``: each time the table grows by the number of hash values,
    one more hash must agree for the pair to fall into one window."""
    needed = max(1.0, math.log(max(vectors, 1) / window, 2 * DIRECTIONS)) if vectors > window else 1.0
    return math.ceil(math.log(MISSED) / math.log(1 - AGREEMENT**needed))


def _units(vectors: pd.Series, size: int) -> np.ndarray:
    """Vectors of length one, as rows; a shorter vector ends in zeros."""
    rows = np.zeros((len(vectors), size))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers would not be finite
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def sort_keys(units: np.ndarray, passes: int) -> np.ndarray:
    """One key per vector and pass."""
    keys = np.zeros((len(units), passes), np.int64)
    for p in range(passes):
        random = np.random.default_rng(p)
        for _ in range(HASHES):
            along = units @ random.normal(size=(units.shape[1], DIRECTIONS))
            most = np.abs(along).argmax(axis=1)
            keys[:, p] = keys[:, p] * (2 * DIRECTIONS) + 2 * most + (along[np.arange(len(units)), most] > 0)
    return keys


def _links_in_window(block: pd.DataFrame, size: int, similar: float, window: int) -> pd.DataFrame:
    """Similar pairs at most ``window`` places apart, as one link from each
    vector to the first one that it is connected with here."""
    block = block.sort_values("position")
    units, place, ids = _units(block["vector"], size), block["position"].to_numpy(), block["rep"].to_numpy()
    found = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(units), _STEP):
        end = min(at + _STEP + window, len(units))
        i, j = np.nonzero(units[at : at + _STEP] @ units[at:end].T >= similar)
        near = (i < j) & (place[at + j] - place[at + i] <= window)
        found.append(np.stack([at + i[near], at + j[near]]))
    root = local_roots(len(units), *np.concatenate(found, axis=1))
    linked = root != np.arange(len(units))
    return pd.DataFrame({"a": ids[root[linked]], "b": ids[linked]})


def _pass_links(ordered: DataFrame, size: int, similar: float, window: int) -> DataFrame:
    """Links among neighbours in one order. The first rows of each block
    also belong to the one before, so no window ends at a block's edge."""
    block = F.expr(f"position div {BLOCK}")
    blocks = F.when(F.col("position") % BLOCK < window, F.array(block, block - 1)).otherwise(F.array(block))
    return (
        ordered.withColumn("block", F.explode(blocks))
        .groupBy("block")
        .applyInPandas(lambda rows: _links_in_window(rows, size, similar, window), "a long, b long")
    )


def _count_links(members: DataFrame, size: int, similar: float) -> DataFrame:
    """Per member of a component the copies of others that are similar.

    A component of any size is compared in blocks of bounded size.
    """

    def count(block: pd.DataFrame) -> pd.DataFrame:
        left, right = block[block["side"] == 0], block[block["side"] == 1]
        if left.empty or right.empty:
            return pd.DataFrame({"rep": [], "links": []}, dtype="int64")
        rows, columns, copies = _units(left["vector"], size), _units(right["vector"], size).T, right["copies"].to_numpy()
        same = left["rep"].to_numpy()[:, None] == right["rep"].to_numpy()[None, :]
        near = np.concatenate([rows[at : at + _STEP] @ columns >= similar for at in range(0, len(rows), _STEP)])
        return pd.DataFrame({"rep": left["rep"].to_numpy(), "links": (near & ~same) @ copies})

    slices = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("slices"))
    dealt = members.join(slices, "root").withColumn("own", F.pmod(F.xxhash64("rep"), "slices"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    carried = ["root", "rep", "copies", "vector"]
    left = dealt.select(*carried, F.lit(0).alias("side"), F.col("own").alias("i"), every.alias("j"))
    right = dealt.select(*carried, F.lit(1).alias("side"), every.alias("i"), F.col("own").alias("j"))
    counts = map_groups(left.unionByName(right), ["root", "i", "j"], count, "rep long, links long")
    return counts.groupBy("rep").agg(F.sum("links").alias("links"))


def near_vectors(
    vectors: DataFrame,
    similar: float = SIMILAR,
    window: int = WINDOW,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row per vector: ``n_links`` (other vectors with a cosine of
    ``similar`` or more), ``component_id`` (the smallest id reachable over
    such links) and ``kept``, true for that smallest one.

    Vectors that are NULL, empty, all zero, or hold a NULL or a number that
    is not finite link with nothing and are kept, and so are vectors without
    an id. Each row counts as a
    vector, repeated rows too. Of vectors of different lengths the shorter
    one counts as ending in zeros. An empty table gives an empty result.
    """
    given = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    hashes = {"hash_a": F.xxhash64("vector"), "hash_b": F.xxhash64(F.lit(1), "vector")}
    rows = given.withColumns({"usable": usable} | hashes)

    # Equal vectors are compared once.
    firsts = reuse(
        rows.where("usable")
        .groupBy("hash_a", "hash_b")
        .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    )
    n, size = firsts.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    passes = passes_for(n, window)

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = sort_keys(_units(batch["vector"], size), passes)
            yield batch[["rep", "vector"]].assign(keys=list(keys))

    kind = firsts.schema["vector"].dataType.simpleString()
    keys = reuse(firsts.mapInPandas(keyed, f"rep long, vector {kind}, keys array<long>"))
    links = firsts.select(F.col("rep").alias("a"), F.col("rep").alias("b")).limit(0)
    for p in range(passes if n else 0):
        ordered = number_rows(keys.select(F.col("keys")[p].alias("key"), "rep", "vector"), "key", "rep")
        links = reuse(links.unionByName(_pass_links(ordered, size, similar, window)).distinct())

    groups = reuse(components(links))
    roots = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct()).withColumnRenamed("node", "rep")
    counts = _count_links(firsts.join(roots, "rep"), size, similar).join(roots, "rep")
    classes = firsts.join(counts, "rep", "left").select(
        "hash_a", "hash_b",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "rep").alias("component_id"),
    )
    found = rows.where("usable").select("vec_id", "hash_a", "hash_b").join(classes, ["hash_a", "hash_b"])
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (
        found.select("vec_id", "n_links", "component_id")
        .unionByName(alone)
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
