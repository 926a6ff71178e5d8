"""Finding benchmark passages in training documents despite changed words.

Spaced seeds: a mask selects some of the words in a short window and
ignores the others, so a hash of the selected words is the same when only
ignored words differ. Windows of both tables are joined on these hashes.
Each hit fixes how document and passage lie against each other; there the
two are compared word by word. Where words were inserted or left out, the
rest of the passage lies at a neighbouring offset and has hits of its own,
so words found at those offsets count too. An item leaked when a long enough
stretch of it agrees. Everything is made of Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.corpus import documents, id_and_text
from adlens.operators.joins import broadcast_if_small
from adlens.operators.materialize import reuse
from adlens.sources.tables import read_table

#: 1: the word at this place of the window counts; 0: it may be any word.
#: Whichever words are changed in a stretch of ``TOLERANT_WORDS`` to ``STRETCH_WORDS``
#: words, one of the masks fits as long as ``MIN_AGREEMENT`` of them are left.
MASKS = ("11011", "1111", "11000011")
#: An item leaked if at least this share of the words of a stretch stands in the document.
MIN_AGREEMENT = 0.75
#: Length of the stretch; a shorter item is one stretch as a whole.
STRETCH_WORDS = 24
#: Items with fewer words must occur unchanged.
TOLERANT_WORDS = 8
#: Items with fewer words than this are common phrases and match nothing.
SHORTEST_ITEM = 3
#: Hits that lie at most so many words apart belong to one occurrence.
MAX_SHIFT = 5
#: Longer items are compared in overlapping passages of so many words.
PASSAGE_WORDS = 60

_GAP = r"[\x20\x09-\x0D]+"


def _word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(F.lower(text), _GAP), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _with_seeds(df: DataFrame, words: str, masks: list[str]) -> DataFrame:
    """One row per word and mask, with the ``seed`` of the window that starts
    ``at`` this word, in place of ``words``; a NULL seed where the mask does not fit."""

    def seeds(word: Column, i: Column) -> Column:
        def under(mask: str) -> Column:
            places = [place for place, used in enumerate(mask) if used == "1"]
            seed = F.xxhash64(F.lit(mask), word, *[F.get(F.col(words), i + place) for place in places[1:]])
            return F.when(i + len(mask) <= F.size(words), seed)

        return F.array(*map(under, masks))

    rest = [c for c in df.columns if c != words]
    # The outer form: for the inner one Spark adds a filter on the array's size, which computes all seeds twice.
    return df.select(*rest, F.posexplode_outer(F.transform(words, seeds)).alias("at", "seeds")).select(
        *rest, "at", F.explode_outer("seeds").alias("seed")
    )


def _item_seeds(probes: DataFrame) -> tuple[DataFrame, list[str]]:
    """The seeds of all passages, and the masks that the documents need: an
    item too short for changes has one seed, made of all its words."""
    size = F.size("passage")
    short = probes.where((size >= SHORTEST_ITEM) & (size < TOLERANT_WORDS))
    keys, masks = _with_seeds(probes.where(size >= TOLERANT_WORDS), "passage", list(MASKS)), list(MASKS)
    for (length,) in short.select(size).distinct().collect():
        whole = "1" * length
        keys = keys.unionByName(_with_seeds(short.where(size == length), "passage", [whole]))
        masks += [whole] if whole not in masks else []
    return keys.where("seed IS NOT NULL").withColumnRenamed("at", "passage_at"), masks


def passages(benchmark: DataFrame) -> DataFrame:
    """Items cut into passages of at most ``PASSAGE_WORDS`` words that overlap by half."""
    half = PASSAGE_WORDS // 2
    items = benchmark.select("item_id", _word_hashes(F.coalesce("text", F.lit(""))).alias("item"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("item") - half - 1, F.lit(0)), F.lit(half))
    return items.select("item_id", "item", F.explode(starts).alias("start")).select(
        "item_id", "start", F.slice("item", F.col("start") + 1, F.lit(PASSAGE_WORDS)).alias("passage")
    )


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def _judged(same: Column) -> Column:
    """Whether the passage leaked and the share of its words that were found,
    where ``same`` has 1 for each word found and 0 for each other one."""
    size, found = F.size(same), _total(same)
    stretch = F.least(size, F.lit(STRETCH_WORDS))
    needed = F.when(size < TOLERANT_WORDS, size).otherwise(F.ceil(stretch * MIN_AGREEMENT))
    enough = F.exists(F.sequence(F.lit(1), size - stretch + 1), lambda at: _total(F.slice(same, at, stretch)) >= needed)
    return F.struct(F.when(found >= needed, enough).otherwise(False).alias("leaked"), (found / size).alias("agreement"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    An item is found when ``MIN_AGREEMENT`` of the words in any
    ``STRETCH_WORDS`` consecutive ones of it, or in the whole of a shorter
    item, stand in the document in place, give or take inserted and missing
    words. Items of fewer than ``TOLERANT_WORDS`` words must occur
    unchanged; those of one or two words match nothing, and neither do NULL
    or empty texts. Documents without a leak have no row.

    ``position`` is the word of the document at which the best agreeing
    passage would start (it can lie before the text), ``agreement`` the share of
    all that passage's words found; it is low if the document holds only a part.
    """
    texts = id_and_text(docs)
    probes = reuse(passages(benchmark).distinct())
    keys, masks = _item_seeds(probes)
    hits = reuse(
        _with_seeds(texts.select("doc_id", _word_hashes(F.col("text")).alias("words")), "words", masks)
        .join(broadcast_if_small(reuse(keys)), "seed")
        .select("doc_id", "item_id", "start", (F.col("at") - F.col("passage_at")).alias("position"))
        .distinct()
    )
    suspects = broadcast_if_small(hits.select("doc_id").distinct())
    around = Window.partitionBy("doc_id", "item_id", "start").orderBy("position").rangeBetween(-MAX_SHIFT, MAX_SHIFT)
    placed = hits.withColumn("offsets", F.collect_list("position").over(around)).join(probes, ["item_id", "start"])
    same = F.transform(
        "passage",
        lambda word, i: F.exists("offsets", lambda at: F.coalesce(F.get("words", at + i) == word, F.lit(False))).cast("int"),
    )
    return (
        texts.join(suspects, "doc_id", "left_semi")
        .select("doc_id", _word_hashes(F.col("text")).alias("words"))
        .join(placed, "doc_id")
        .select("doc_id", "item_id", "position", F.element_at(F.transform(F.array(same), _judged), 1).alias("judged"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("judged.leaked", "judged.agreement", "position")).alias("best"))
        .where("best.leaked")
        .select("doc_id", "item_id", "best.position", "best.agreement")
    )


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
