"""Preparing a text corpus for training, stage by stage.

Each stage reads the documents that the one before it kept and wrote.
Stages return the columns of ``documents``; the last returns the packed
token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.config import new_run_dir
from adlens.llm.corpus import documents
from adlens.llm.decontamination import find_leaks
from adlens.llm.near_duplicates import near_duplicates
from adlens.llm.packing import pack_documents
from adlens.llm.quality_rules import judge_quality
from adlens.llm.secret_scan import mask_secrets, train_finder
from adlens.sources.tables import read_table


#: Tells rows apart, also those without an id or with the same one; exact copies share it.
_KEY = "row_key"


def _with_keys(docs: DataFrame) -> DataFrame:
    return docs.withColumn(_KEY, F.xxhash64("doc_id", "text"))


def _by_key(keyed: DataFrame) -> DataFrame:
    """Key and text in the form of documents, so that verdicts name the row."""
    return keyed.select(F.col(_KEY).alias("doc_id"), "text")


def _keys_of(verdicts: DataFrame) -> DataFrame:
    return verdicts.select(F.col("doc_id").alias(_KEY)).distinct()


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that the quality rules accept."""
    keyed = _with_keys(docs)
    good = _keys_of(judge_quality(_by_key(keyed)).where("kept"))
    return keyed.join(good, _KEY, "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only one document of each group of near duplicates: the one with the
    smallest id, or any if none has an id. Of repeated rows one stays."""
    keyed = _with_keys(docs)
    groups = near_duplicates(_by_key(keyed)).select(F.col("doc_id").alias(_KEY), "component_id")
    firsts = (
        keyed.select(_KEY, "doc_id")
        .distinct()
        .join(groups.distinct(), _KEY)
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", _KEY)).alias("first"))
        .select(f"first.{_KEY}")
    )
    # The second hash keeps both of two different documents whose keys clash.
    kept = keyed.join(firsts, _KEY, "left_semi").withColumn("second_key", F.xxhash64("text", "doc_id"))
    return kept.dropDuplicates([_KEY, "second_key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents without a benchmark passage."""
    keyed = _with_keys(docs)
    leaks = _keys_of(find_leaks(_by_key(keyed), read_table(spark, sf_dir, "benchmark")))
    return keyed.join(leaks, _KEY, "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` counted anew."""
    # As text: pandas turns whole numbers next to a NULL into floats, which changes large ids.
    named = docs.withColumn("doc_id", F.col("doc_id").cast("string"))
    return mask_secrets(named, train_finder(docs)).withColumns(
        {c: value.cast(docs.schema[c].dataType) for c, value in (("doc_id", F.col("doc_id")), ("n_chars", F.length("text")))}
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as pieces of packed token sequences."""
    keyed = _with_keys(docs)
    packed = pack_documents(_by_key(keyed))
    ids = keyed.select(_KEY, F.col("doc_id").alias("id")).distinct()
    return packed.join(ids, packed["doc_id"] == ids[_KEY]).withColumn("doc_id", F.col("id")).drop(_KEY, "id")


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet in the
    shared folder and read again by the next."""
    docs, folder = documents(spark, sf_dir), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
