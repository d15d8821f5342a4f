"""Ready-to-run jobs over a folder of ``<table>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktrail.llm import (
    bpe,
    collocations,
    decontaminate,
    exact_dedup,
    html_text,
    language,
    likelihood,
    packing,
    quality,
    simhash,
    warc,
)
from marktrail.session import fresh_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones.

    The other third, chosen by a checksum of the id, is marked ``held_out`` and
    shows how well the prediction works.
    """
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.learn(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of it they contain."""
    return decontaminate.find_contained(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    encoded = bpe.encode_texts(_table(spark, tables_dir, "documents"))
    return bpe.decode_ids(encoded).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document and the one that stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC files and return what the files say about it."""
    folder = fresh_dir(spark, "warc")
    warc.write_archive(_table(spark, tables_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return html_text.extract_text(_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, write the ids as packed matrices and read them back."""
    folder = fresh_dir(spark, "packed")
    packing.pack_texts(_table(spark, tables_dir, "documents")).write.parquet(folder)
    return spark.read.schema(packing.PACKED).parquet(folder)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's text is under a network trained on all of them."""
    docs = _table(spark, tables_dir, "documents")
    return likelihood.score_documents(docs, likelihood.fit(docs))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of two or three words that belong together, the best of each language."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labelled ones.

    The last quarter, chosen by a checksum of the id, is marked ``held_out`` and
    shows how well the scores work.
    """
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = quality.learn(docs.where(~held_out), _table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted")
    )
