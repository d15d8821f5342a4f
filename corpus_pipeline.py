"""Turns raw documents into token ids for training.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage before
it kept.  All but the last return the columns of ``docs``.  A document without
an id can't be named in a decision, so it stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marktrail.functions.joins import broadcast_if_small
from marktrail.llm import bpe, decontaminate, exact_dedup, language, simhash
from marktrail.session import ensure_checkpoint_dir, fresh_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id isn't in ``dropped``; the texts stay where they are while it is small."""
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.join(broadcast_if_small(dropped.select("doc_id").distinct().checkpoint()), "doc_id", "left_anti").select(
        docs.columns
    )


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, since they hold no words."""
    found = language.identify_languages(docs, language.learn(docs))
    return _without(docs, found.where(found["lang_pred"] == language.UNDETERMINED))


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, simhash.near_duplicates(docs).where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, decontaminate.find_contained(docs, items))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every remaining document, as (doc_id, ids)."""
    return bpe.encode_texts(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_one_of_equals),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing what each one keeps."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_dir(spark, stage.__name__)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
