"""Groups of near-duplicate documents from an inverted index over MinHash signatures.

A document's set holds its five-word shingles. Its signature has one
minimum per coordinate, and two documents collide in a coordinate with a
probability equal to their Jaccard similarity. Every coordinate-value pair
is a posting list. Pairs must collide in ``MIN_COLLISIONS`` coordinates,
so it suffices to merge the lists of each document's rarest pairs, as many
as it has beyond ``MIN_COLLISIONS - 1`` (the prefix), and to skip the long
lists: the other collisions are counted on the signatures of the pairs
found. What passes is confirmed on the full sets.

Copies with equal sets share one representative. In a large group of near
copies all pairs would be quadratic in its size, so each list first links
its members with one hub; afterwards members are compared only where lists
still hold several components, and only across components. No link that
could join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.corpus import documents, id_and_text, map_groups, steps
from adlens.llm.word_hashes import shingle_sets
from adlens.operators.joins import broadcast_if_small
from adlens.operators.materialize import reuse

SIMILAR_PERCENT = 75
COORDINATES = 32
#: At a similarity of 0.75, a pair has fewer collisions once in 700,000 cases.
MIN_COLLISIONS = 12
#: Documents on either side of a block in which groups are compared, and their shingles.
BLOCK, BLOCK_SHINGLES = 512, 2_000_000
_SHINGLE_STEP = 1 << 12

_SKETCH = ["sketch_0", "sketch_1", "sketch_2", "sketch_3"]
_CARRIED = ["n_shingles", *_SKETCH]
_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, COORDINATES, dtype=np.uint64)


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        values = shingles[at : at + 4096, None] * _FACTORS + _SHIFTS
        least = np.minimum(least, (values ^ (values >> np.uint64(29))).min(axis=0))
    return least


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per document its number of shingles, two hashes that tell its set,
    its signature, and a sketch with eight bits of each coordinate."""

    def fingerprint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].tolist()
            for start, end in steps(texts):
                sets = shingle_sets(texts[start:end])
                signatures = np.array([_signature(s) for s in sets])
                sketches = (signatures >> np.uint64(7)).astype(np.uint8).view(np.int64)
                yield pd.DataFrame(
                    {
                        "doc_id": ids[start:end],
                        "n_shingles": [len(s) for s in sets],
                        "set_a": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                        "set_b": np.array([np.bitwise_xor.reduce(s) for s in sets], np.uint64).view(np.int64),
                        "signature": list(signatures.view(np.int64)),
                    }
                    | dict(zip(_SKETCH, sketches.T))
                )

    columns = "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>"
    return id_and_text(docs).mapInPandas(fingerprint, f"{columns}, {', '.join(f'{c} long' for c in _SKETCH)}")


def _collisions(left: str, right: str) -> Column:
    """Coordinates in which two sketches agree: the zero bytes of their XOR."""
    total = F.lit(COORDINATES)
    for c in _SKETCH:
        x = F.col(f"{left}.{c}").bitwiseXOR(F.col(f"{right}.{c}"))
        for shift in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        total = total - F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))
    return total


def _promising(left: str, right: str, percent: int) -> Column:
    sizes = [F.col(f"{side}.n_shingles") for side in (left, right)]
    alike_in_size = F.least(*sizes) * 100 >= F.greatest(*sizes) * percent
    return alike_in_size & (_collisions(left, right) >= MIN_COLLISIONS)


def _ordered(left: str, right: str) -> list[Column]:
    return [F.least(f"{left}.rep", f"{right}.rep").alias("a"), F.greatest(f"{left}.rep", f"{right}.rep").alias("b")]


def _prefixes(firsts: DataFrame) -> DataFrame:
    """The posting lists to merge: for each representative its rarest
    coordinate-value pairs that another one has too. ``company`` sums the
    lengths of all its lists; it is largest in the middle of a group."""
    postings = firsts.select("rep", F.posexplode("signature").alias("coordinate", "value")).select(
        "rep", F.xxhash64("coordinate", "value").alias("key")
    )
    shared = postings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        postings.join(shared, "key")
        .groupBy("rep")
        .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
        .where(F.size("keys") >= MIN_COLLISIONS)
        .withColumn("company", F.aggregate("keys", F.lit(0).cast("long"), lambda total, k: total + k["n"]))
        .select("rep", "company", F.explode(F.slice("keys", F.lit(1), F.size("keys") - (MIN_COLLISIONS - 1))).alias("k"))
        .select("rep", "company", F.col("k.key").alias("key"))
        .join(firsts.select("rep", *_CARRIED), "rep")
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left, right = batch["text_a"].tolist(), batch["text_b"].tolist()
            keep = []
            for start, end in steps([x + y for x, y in zip(left, right)]):
                both = shingle_sets(left[start:end] + right[start:end])
                for x, y in zip(both[: end - start], both[end - start :]):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.loc[keep, ["a", "b"]]

    sides = [texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in ("a", "b")]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInPandas(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): each ``node`` with the
    smallest id it can reach as ``root``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each
    step is an aggregation and a join on the node, without any node's
    neighbours in one place.
    """

    def least(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))

    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    before = None
    while True:
        edges = reuse(edges)
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = least(large)
        handed = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = handed.unionByName(lowest.select("u", F.col("m").alias("v"))).where("u != v").distinct()


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` nodes with links a-b the smallest node that each can reach."""
    root = np.arange(n)
    while True:
        new, low = root.copy(), np.minimum(root[a], root[b])
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _may_link(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> np.ndarray:
    """Which left and right rows lie in different components and are
    promising, by the same test as everywhere else."""
    same = np.zeros((len(left), len(right)), np.uint8)
    for c in _SKETCH:
        mine, theirs = (np.ascontiguousarray(side[c].to_numpy(np.int64)).view(np.uint8).reshape(-1, 8) for side in (left, right))
        for byte in range(8):
            same += mine[:, byte, None] == theirs[None, :, byte]
    sizes = [side["n_shingles"].to_numpy(np.int64) for side in (left, right)]
    small, large = np.minimum(sizes[0][:, None], sizes[1]), np.maximum(sizes[0][:, None], sizes[1])
    apart = left["root"].to_numpy()[:, None] != right["root"].to_numpy()
    return apart & (same >= MIN_COLLISIONS) & (small * 100 >= large * percent)


def _promising_rows(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The rows of a block that may link with one of the other side."""
    left, right = block[block["side"] == 0], block[block["side"] == 1]
    may = _may_link(left, right, percent)
    return pd.concat([left[may.any(axis=1)], right[may.any(axis=0)]])


def _links_in_block(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Which components the similar pairs of a block connect.

    Sets become rows of 0/1 matrices over the shingles that occur twice or
    more, a slice of them at a time; matrix products add up the sizes of all
    intersections. However many pairs are similar, each component is linked
    once, with the smallest one that it is connected with here.
    """
    left, right = block[block["side"] == 0], block[block["side"] == 1]
    sets = shingle_sets(left["text"].tolist() + right["text"].tolist())
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_inverse=True, return_counts=True)
    used = count[column] > 1
    row, place = np.repeat(np.arange(len(sets)), sizes)[used], (np.cumsum(count > 1) - 1)[column[used]]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    common = np.zeros((len(left), len(right)), np.float64)
    for at in range(0, int(place[-1]) + 1 if len(place) else 0, _SHINGLE_STEP):
        start, end = np.searchsorted(place, [at, at + _SHINGLE_STEP])
        matrix = np.zeros((len(sets), _SHINGLE_STEP), np.float32)
        matrix[row[start:end], place[start:end] - at] = 1
        common += matrix[: len(left)] @ matrix[len(left) :].T
    union = sizes[: len(left), None] + sizes[None, len(left) :] - common
    i, j = np.nonzero((100 * common >= percent * union) & _may_link(left, right, percent))
    roots, node = np.unique(np.concatenate([left["root"].to_numpy()[i], right["root"].to_numpy()[j]]), return_inverse=True)
    reached = roots[local_roots(len(roots), node[: len(i)], node[len(i) :])]
    return pd.DataFrame({"a": reached, "b": roots})[reached != roots]


def _links_across(bundles: DataFrame, links: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between different components inside the bundles.

    A bundle joins the posting lists that have the same hub, so every pair
    to be counted meets in one. Members outside a bundle's largest component
    are compared with all its members, in blocks of bounded size that spread
    over the tasks: first by their sketches, then the promising rows by
    their texts.
    """
    rooted = reuse(
        bundles.join(links.withColumnRenamed("node", "rep"), "rep", "left").withColumn("root", F.coalesce("root", "rep"))
    )
    side = F.greatest(F.lit(1), F.least(F.lit(BLOCK), F.lit(BLOCK_SHINGLES) / F.max("longest")))
    sizes = reuse(
        rooted.groupBy("bundle", "root")
        .agg(F.count(F.lit(1)).alias("n"), F.max("n_shingles").alias("longest"))
        .groupBy("bundle")
        .agg(F.max(F.struct("n", "root")).alias("most"), F.sum("n").alias("members"), F.floor(side).alias("side_rows"))
        .where("members > most.n")
        .select(
            "bundle", F.col("most.root").alias("main"),
            F.ceil((F.col("members") - F.col("most.n")) / F.col("side_rows")).alias("rows"),
            F.ceil(F.col("members") / F.col("side_rows")).alias("columns"),
        )
    )
    mixed = rooted.join(broadcast_if_small(sizes), "bundle")
    own, every = F.xxhash64("rep"), lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    carried = ["rep", "root", *_CARRIED]
    left = mixed.where("root != main").select(
        "bundle", F.pmod(own, "rows").alias("i"), every("columns").alias("j"), F.lit(0).alias("side"), *carried
    )
    right = mixed.select("bundle", every("rows").alias("i"), F.pmod(own, "columns").alias("j"), F.lit(1).alias("side"), *carried)
    block = ["bundle", "i", "j"]
    columns = ", ".join(f"{c} {'int' if c == 'side' else 'long'}" for c in [*block, "side", *carried])
    promising = map_groups(left.unionByName(right), block, lambda rows: _promising_rows(rows, percent), columns)
    with_texts = promising.join(texts.withColumnRenamed("doc_id", "rep"), "rep")
    return map_groups(with_texts, block, lambda rows: _links_in_block(rows, percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` (the smallest
    doc_id linked with it over any number of steps) and ``kept``, true for
    that smallest document.

    Documents without words are linked with nothing and kept. Repeated rows
    of one doc_id share its component. An empty table gives an empty result.
    """
    texts = id_and_text(docs)
    prints = reuse(fingerprints(docs))
    sets = prints.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"))
    firsts = reuse(prints.join(sets.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi")
                   .withColumnRenamed("doc_id", "rep").dropDuplicates(["rep"]))
    lists = reuse(_prefixes(firsts))

    hubs = lists.groupBy("key").agg(F.max(F.struct("company", "rep", *_CARRIED)).alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = reuse(
        lists.alias("x")
        .join(hubs.select("key", "hub.*").alias("hub"), "key")
        .where((F.col("x.rep") != F.col("hub.rep")) & _promising("x", "hub", percent))
        .select(*_ordered("x", "hub"))
        .distinct()
    )
    links = components(_confirmed(stars, texts, percent))

    bundles = lists.join(hubs.select("key", F.col("hub.rep").alias("bundle")), "key").select("bundle", "rep", *_CARRIED).distinct()
    more = _links_across(bundles, links, texts, percent)
    groups = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    classes = sets.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_a", "set_b", F.coalesce("root", "rep").alias("component_id")
    )
    found = prints.where("n_shingles > 0").select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"])
    alone = prints.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (
        found.select("doc_id", "n_shingles", "component_id")
        .unionByName(alone)
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.75 or more."""
    return near_duplicates(documents(spark, tables_dir))
