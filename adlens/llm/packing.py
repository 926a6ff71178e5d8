"""Packing tokenised documents into as few fixed-length sequences as possible.

Best-fit in bulk-synchronous rounds. Each round range-sorts the unplaced
pieces together with the gaps left in the sequences, longest first, and
sweeps over them: a gap opens, and a piece closes the gap opened last,
which is the smallest one that is still free and long enough. Every
partition sweeps its own range, and the number of gaps open at its start
comes from the partitions before it, so the outcome is that of one sweep
over everything. Pieces that want the same gap are told apart by their rank
in the sort order; those left without one try again in the next round,
against the gaps as they are then.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.corpus import documents, id_and_text
from adlens.llm.token_ids import END_ID, ID_BYTES, encoder
from adlens.operators.materialize import reuse

SEQUENCE_TOKENS = 4096

_GAP, _PIECE = 0, 1
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def encode_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of each document's token ids, closed by an end id.

    Only documents of more than ``capacity`` ids are cut, into pieces of
    that length and a last one with the rest. A NULL or empty text is the
    end id alone. Repeated rows are encoded once each.
    """
    end = END_ID.to_bytes(ID_BYTES, "little")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = encoder(tokenizer_dir).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = ids_of(text) + end
                for piece, at in enumerate(range(0, len(ids), capacity * ID_BYTES)):
                    part = ids[at : at + capacity * ID_BYTES]
                    rows.append((doc_id, piece, at // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return id_and_text(docs).mapInPandas(encode, _PIECES)


def _sweep(rows: DataFrame) -> DataFrame:
    """Match pieces with gaps; ``rows`` hold size, kind and id.

    Adds ``level``: a gap raises the number of open gaps to its level and
    a piece lowers it from its level, so a piece takes the gap just before
    it on the same level. ``mate`` and ``mate_size`` name the other side of
    a match and are NULL for rows without one.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = reuse(
        rows.repartitionByRange(parts, F.desc("size"), "kind", "id").sortWithinPartitions(F.desc("size"), "kind", "id")
    )
    rise = F.sum(F.when(F.col("kind") == _GAP, 1).otherwise(-1))
    rises = dict(ordered.groupBy(F.spark_partition_id()).agg(rise).collect())
    last = max(rises, default=0)
    before = [0, *accumulate(rises.get(i, 0) for i in range(last + 1))]

    def levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        height = before[TaskContext.get().partitionId()]
        for batch in batches:
            is_piece = batch["kind"].to_numpy() == _PIECE
            heights = height + np.cumsum(np.where(is_piece, -1, 1))
            yield batch.assign(level=heights + is_piece)
            height = int(heights[-1]) if len(heights) else height

    along = Window.partitionBy("level").orderBy(F.desc("size"), "kind")
    near = {
        "mate": (F.lag("id").over(along), F.lead("id").over(along)),
        "mate_size": (F.lag("size").over(along), F.lead("size").over(along)),
    }
    other = F.when(F.col("kind") == _PIECE, F.lag("kind").over(along)).otherwise(F.lead("kind").over(along))
    return (
        ordered.mapInPandas(levels, "size long, kind int, id long, level long")
        .withColumns({"matched": F.coalesce(other != F.col("kind"), F.lit(False))}
                     | {k: F.when(F.col("kind") == _PIECE, back).otherwise(ahead) for k, (back, ahead) in near.items()})
        .select("size", "kind", "id", *(F.when(F.col("matched"), F.col(k)).alias(k) for k in near))
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece (``item``, ``length`` from 1 to ``capacity``) its
    ``sequence_id`` and its ``offset`` there; offsets leave no holes."""
    spark = pieces.sparkSession
    full = pieces.where(F.col("length") == capacity).select("item", "length", (-1 - F.col("item")).alias("sequence_id"))
    placed = [full]
    waiting = pieces.where(F.col("length") < capacity).select(F.col("length").alias("size"), F.col("item").alias("id"))
    gaps = spark.range(0).select(F.col("id").alias("bin"), F.col("id").alias("gap"))
    opened = largest_gap = 0
    while True:
        # Pieces longer than every gap need new sequences; in the first round these are all pieces.
        left = waiting.agg(
            F.max("size").alias("longest"),
            F.sum(F.when(F.col("size") > largest_gap, F.col("size"))).alias("stuck"),
        ).first()
        if left["longest"] is None:
            break
        new = -(-(left["stuck"] or 0) // capacity)
        fresh = spark.range(opened, opened + new).select(F.col("id").alias("bin"), F.lit(capacity).cast("long").alias("gap"))
        opened += new
        # A gap that could hold several of the longest waiting pieces counts as that many gaps.
        share = F.greatest(F.lit(1).cast("long"), F.expr(f"gap div {left['longest']}"))
        slots = (
            gaps.unionByName(fresh)
            .withColumn("slots", share)
            .select("bin", "gap", "slots", F.explode(F.sequence(F.lit(1).cast("long"), "slots")).alias("slot"))
            .select(
                F.expr("gap div slots + if(slot = 1, gap % slots, 0)").alias("size"),
                F.lit(_GAP).alias("kind"),
                F.col("bin").alias("id"),
            )
        )
        swept = reuse(_sweep(slots.unionByName(waiting.select("size", F.lit(_PIECE).alias("kind"), "id"))))
        found = swept.where(F.col("kind") == _PIECE)
        placed.append(
            found.where(F.col("mate").isNotNull()).select(
                F.col("id").alias("item"), F.col("size").alias("length"), F.col("mate").alias("sequence_id")
            )
        )
        waiting = found.where(F.col("mate").isNull()).select("size", "id")
        gaps = (
            swept.where(F.col("kind") == _GAP)
            .groupBy(F.col("id").alias("bin"))
            .agg(F.sum(F.col("size") - F.coalesce("mate_size", F.lit(0))).alias("gap"))
            .where(F.col("gap") > 0)
        )
        largest_gap = gaps.agg(F.max("gap")).first()[0] or 0
    together = placed[0]
    for more in placed[1:]:
        together = together.unionByName(more)
    in_order = Window.partitionBy("sequence_id").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    return together.select(
        "item", "sequence_id", F.coalesce(F.sum("length").over(in_order), F.lit(0)).alias("offset")
    )


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode documents, cut the overlong ones and pack all pieces.

    An empty table gives an empty result.
    """
    pieces = reuse(encode_pieces(docs, capacity, tokenizer_dir).withColumn("item", F.monotonically_increasing_id()))
    return pieces.join(pack(pieces, capacity), "item").drop("item")


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 4096 tokens."""
    return pack_documents(documents(spark, tables_dir))
