"""SimHash near-duplicates by meeting in the middle.

Two fingerprints at most ``distance`` bits apart have a common neighbour within
half that distance of each.  So every fingerprint emits all variants within half
the distance, and fingerprints that emit the same variant are linked.

The shuffle goes by the leading bits of the variants.  A fingerprint travels
once to every block of variants that it reaches, and the variants themselves are
written out and sorted inside the block, in bounded portions.  That moves dozens
of rows per fingerprint instead of thousands.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktrail.llm.components import connected_components
from marktrail.session import ensure_checkpoint_dir

BITS = 64
#: Fingerprints that a block of variants receives on average, and variants sorted at once.
BLOCK_FINGERPRINTS = 50_000
PORTION = 4_000_000


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of the text's word shingles; 0 for a text without words.

    Words are runs of other than ASCII white space, A-Z in lower case.  A bit is
    set when over half of the shingles' XXH64 values (seed 42) have it set.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    count = len(words) - width + 1
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts[:count].tolist(), ends[width - 1 :].tolist())),
        np.uint64,
        count,
    )
    votes = np.zeros(BITS, np.int64)
    for at in range(0, count, 65_536):
        part = hashes[at : at + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > count).tobytes(), "big")


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4
) -> DataFrame:
    """(doc_id, bits) for every row; ``bits`` holds the fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = np.array([fingerprint(x.as_py(), shingle_words) for x in texts], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(compute, "doc_id long, bits long")


def _masks(width: int, flips: int) -> list[int]:
    """All numbers of ``width`` bits with at most ``flips`` bits set, fewest first."""
    return [sum(1 << i for i in chosen) for k in range(flips + 1) for chosen in combinations(range(width), k)]


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after every pair (a, b) took the smaller label of the two."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        np.minimum.at(labels, before[a], low)
        np.minimum.at(labels, before[b], low)
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        labels = labels[labels]
        if np.array_equal(labels, before):
            break
    return labels


def _collisions(
    values: np.ndarray, spare: np.ndarray, width: int, distance: int, labels: np.ndarray, which: np.ndarray
) -> np.ndarray:
    """Join the labels of fingerprints with a common variant.

    ``spare`` bits among the lowest ``width`` may still be flipped.  A block
    with too many variants for one portion is split by its next bit.
    """
    if len(which) < 2:
        return labels
    masks = {s: np.array(_masks(width, s), np.uint64) for s in np.unique(spare).tolist()}
    total = sum(len(masks[s]) * int((spare == s).sum()) for s in masks)
    if total > PORTION and width:
        bit = (values[which] >> np.uint64(width - 1)) & np.uint64(1)
        for side in (0, 1):
            left = spare - (bit != side)
            labels = _collisions(values, left[left >= 0], width - 1, distance, labels, which[left >= 0])
        return labels
    low = np.uint64((1 << width) - 1)
    variants = np.concatenate([((values[which[spare == s]] & low)[:, None] ^ masks[s]).ravel() for s in masks])
    owners = np.concatenate([np.repeat(which[spare == s], len(masks[s])) for s in masks])
    order = np.argsort(variants)
    variants = variants[order]
    same = np.flatnonzero(variants[1:] == variants[:-1])
    a, b = owners[order[same]], owners[order[same + 1]]
    near = np.bitwise_count(values[a] ^ values[b]) <= distance
    return _joined(labels, a[near], b[near])


def link_fingerprints(distinct: DataFrame, distance: int = 4) -> DataFrame:
    """Edges (u, v) that connect fingerprints at most ``distance`` bits apart.

    ``distinct`` holds (bits, doc_id), one row per fingerprint.  The edges name
    documents.  They keep every connection but not every pair: a block returns
    at most one edge per fingerprint.  ``distance`` must be even, so that half
    of it is a whole number of bits.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    half, total = distance // 2, distinct.count()
    lead = 4
    while lead < 32 and total * len(_masks(lead, half)) / 2**lead > BLOCK_FINGERPRINTS:
        lead += 1
    width = BITS - lead

    def collide(table: pa.Table) -> pa.Table:
        values = table["bits"].to_numpy().view(np.uint64)
        docs, spare = table["doc_id"].to_numpy(), table["spare"].to_numpy().astype(np.int64)
        everyone = np.arange(len(values))
        labels = _collisions(values, spare, width, distance, everyone.copy(), everyone)
        linked = labels != everyone
        return pa.table({"u": docs[linked], "v": docs[labels[linked]]})

    flips = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(half - m.bit_count()).alias("spare")) for m in _masks(lead, half)])
    return (
        distinct.select("bits", "doc_id", F.explode(flips).alias("flip"))
        .select(
            F.shiftrightunsigned("bits", width).bitwiseXOR(F.col("flip.mask")).alias("block"),
            "bits",
            "doc_id",
            F.col("flip.spare").alias("spare"),
        )
        .groupBy("block")
        .applyInArrow(collide, "u long, v long")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    distance: int = 4,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits, and ``component_id`` is the smallest id reachable over links.  Null,
    empty and blank texts have fingerprint zero and are linked like any other.
    Repeated rows are returned as often as they occur.  Rows without an id keep
    a null id and take the component of their fingerprint, null if no row of
    their component has an id.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    components = connected_components(link_fingerprints(distinct, distance))
    owners = distinct.join(components, distinct["doc_id"] == components["node"], "left").select(
        "bits", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(owners, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
