"""Finding benchmark items inside long documents by size-partitioned MinHash.

The share of an item's word shingles that occur in a document is its
containment there.  A document holds thousands of other shingles, so its own
minimum hashes say nothing about a short item.  The items' do: items are
partitioned by their number of shingles, and each partition has the width of
sketch that it needs.  If an item may miss at most m shingles, the m + 1
smallest hashes of its shingles can't all be missing, so a document that
contains none of them is no candidate, and no match is lost.  Candidates are
verified by exact containment.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktrail.session import ensure_checkpoint_dir

_WORDS = re.compile(r"\w+").findall
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[str]:
    """Runs of letters, digits and underscores in lower case."""
    return _WORDS((text or "").lower())


def shingles(found: list[str], width: int) -> set[tuple[str, ...]]:
    """Distinct runs of ``width`` words."""
    return set(zip(*(found[k:] for k in range(width))))


def shingle_hashes(found: list[str], width: int) -> np.ndarray:
    """One signed 64-bit hash per distinct run of ``width`` words, in ascending order."""
    if not 0 < width <= len(found):
        return np.empty(0, np.int64)
    digest = xxhash.xxh64_intdigest
    hashed = np.fromiter((digest(word) for word in found), np.uint64, len(found))
    count = len(found) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = (total ^ (total >> np.uint64(29))) * _MULTIPLIER + hashed[k : k + count]
    return np.unique(total.view(np.int64))


def sketch_width(shingle_count: int, threshold: float) -> int:
    """Hashes kept for the partition of items with up to the next power of two shingles."""
    bound = 1 << max(0, shingle_count - 1).bit_length()
    return min(shingle_count, math.floor(bound * (1 - threshold) + 1e-9) + 1)


def find_contained(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Items that documents contain, wholly or up to ``threshold`` of their shingles.

    Returns one row per document and item: ``doc_id``, ``item_id``,
    ``item_shingles`` and ``containment``.  Case and punctuation don't count.
    An item of fewer than ``shingle_words`` words is one run of words and found
    wherever a document has it.  Null, empty and wordless texts match nothing, and
    neither do documents without an id.  Repeated rows count once.  Other
    columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    ).where("doc_id is not null and text is not null")

    wanted_items = (
        items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("item_text"))
        .where("item_text is not null")
        .distinct()
    )

    def measure_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = {min(shingle_words, len(words(text))) for text in batch.column(0).to_pylist()}
            yield pa.record_batch([pa.array(widths, pa.int32())], names=["width"])

    # The few widths that occur among the items, ``shingle_words`` at most.
    measured = wanted_items.select("item_text").mapInArrow(measure_items, "width int").where("width > 0").distinct()
    widths = sorted(row["width"] for row in measured.collect())

    def hash_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                found = [
                    np.concatenate([np.empty(0, np.int64), *(shingle_hashes(own, width) for width in widths)])
                    for own in map(words, part.column(1).to_pylist())
                ]
                yield pa.record_batch([part.column(0), pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "hashes"])

    def sketch_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_hashes(own, min(shingle_words, len(own))) for own in map(words, batch.column(1).to_pylist())]
            # Ascending signed order is as good an order of the hashes as any.
            kept = [x[: sketch_width(len(x), threshold)] if len(x) else x for x in found]
            yield pa.record_batch([*batch.columns, pa.array(kept, pa.list_(pa.int64()))], names=["item_id", "item_text", "hashes"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(10_000)
        def item_shingles(text: str) -> tuple[int, set]:
            own = words(text)
            width = min(shingle_words, len(own))
            return width, shingles(own, width)

        for batch in batches:
            out = []
            for row in batch.select(["doc_id", "text", "found"]).to_pylist():
                own, inside = words(row["text"]), {}
                for item in row["found"]:
                    width, wanted = item_shingles(item["item_text"])
                    if width not in inside:
                        inside[width] = shingles(own, width)
                    out.append((row["doc_id"], item["item_id"], len(wanted), len(wanted & inside[width]) / len(wanted)))
            columns = list(zip(*out)) or [[], [], [], []]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.record_batch(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)],
                names=["doc_id", "item_id", "item_shingles", "containment"],
            )

    sketches = (
        wanted_items.mapInArrow(sketch_items, "item_id long, item_text string, hashes array<long>")
        .select("item_id", "item_text", F.explode("hashes").alias("hash"))
    )
    candidates = (
        texts.mapInArrow(hash_documents, "doc_id long, hashes array<long>")
        .select("doc_id", F.explode("hashes").alias("hash"))
        .join(sketches, "hash")
        .select("doc_id", "item_id", "item_text")
        .distinct()
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "item_text")).alias("found"))
        .checkpoint()
    )
    return (
        texts.join(candidates, "doc_id")
        .mapInArrow(verify, "doc_id long, item_id long, item_shingles long, containment double")
        .where(F.col("containment") >= threshold)
        .distinct()
    )
