"""Exact duplicates by naming blocks: equal texts, and only those, get one identity.

A text is cut into blocks of fixed size.  The distinct blocks are sorted and
numbered, then adjacent pairs of numbers are sorted and numbered in turn, until
each document is left with a single number.  Two documents share it exactly
when their texts are equal, because every number stands for one distinct block
or pair and was given out by comparison, not by a digest.

A digest of each block only routes it: the text of a block crosses the network
once, after copies were combined where they were read.  Blocks that share a
digest are told apart by their bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marktrail.functions.joins import broadcast_if_small
from marktrail.session import ensure_checkpoint_dir

DEFAULT_BLOCK_BYTES = 8192


def normalised(text):
    """Column ``text`` with each run of ASCII white space as one space; null is empty."""
    # A lone space is left unmatched: it is most of all white space and stays as it is.
    runs = "\\x20[\\x20\\x09-\\x0D]+|[\\x09-\\x0D][\\x20\\x09-\\x0D]*"
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def _digest(block):
    return F.xxhash64(block)


def _cut(data, size: int):
    """Binary column ``data`` as an array of blocks; an empty text is one empty block."""
    last = F.greatest(F.ceil(F.length(data) / size) - 1, F.lit(0))
    return F.transform(
        F.sequence(F.lit(0).cast("long"), last),
        lambda i: F.substring(data, (i * size + 1).cast("int"), F.lit(size)),
    )


def _numbered_blocks(blocks: DataFrame, digest) -> DataFrame:
    """(digest, name, block) per distinct block; ``block`` only where a digest is shared."""
    distinct = blocks.select(digest(F.col("block")).alias("digest"), "block").distinct()
    shared = F.count(F.lit(1)).over(Window.partitionBy("digest")) > 1
    return (
        distinct.repartitionByRange("digest")
        .select("digest", "block", shared.alias("shared"))
        .select(
            "digest",
            F.monotonically_increasing_id().alias("name"),
            F.when(F.col("shared"), F.col("block")).alias("block"),
        )
        .checkpoint()
    )


def _name_blocks(blocks: DataFrame, digest) -> DataFrame:
    """Replace each block of (id, version, blocks, pos, block) by its name."""
    names = _numbered_blocks(blocks, digest)
    keys = ["id", "version", "blocks", "pos", "name"]
    clear = names.where(F.col("block").isNull()).drop("block")
    named = (
        blocks.withColumn("digest", digest(F.col("block")))
        .drop("block")
        .join(clear, "digest")
        .select(keys)
    )
    clashing = names.where(F.col("block").isNotNull())
    if not clashing.isEmpty():
        told_apart = blocks.withColumn("digest", digest(F.col("block"))).join(
            clashing, ["digest", "block"]
        )
        named = named.union(told_apart.select(keys))
    return named.checkpoint()


def _name_pairs(named: DataFrame) -> DataFrame:
    """Join adjacent names of each document and number the distinct pairs."""
    left, right = F.col("pos") % 2 == 0, F.col("pos") % 2 == 1
    pairs = named.groupBy(
        "id", "version", F.ceil(F.col("blocks") / 2).alias("blocks"), F.floor(F.col("pos") / 2).alias("pos")
    ).agg(
        F.max(F.when(left, F.col("name"))).alias("left"),
        F.coalesce(F.max(F.when(right, F.col("name"))), F.lit(-1)).alias("right"),
    )
    names = (
        pairs.select("left", "right")
        .distinct()
        .repartitionByRange("left", "right")
        .sortWithinPartitions("left", "right")
        .select("left", "right", F.monotonically_increasing_id().alias("name"))
        .checkpoint()
    )
    return pairs.join(names, ["left", "right"]).drop("left", "right").checkpoint()


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = DEFAULT_BLOCK_BYTES,
    digest=_digest,
) -> DataFrame:
    """Group documents whose texts are equal up to runs of ASCII white space.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest
    id among equal texts), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.  A null text counts as empty, so all such rows are equal.
    Rows that repeat both id and text stay one document in each of their rows;
    rows that share an id but not the text are compared separately.  A null id
    is kept only when its whole group has none.  Other columns are ignored.
    ``digest`` maps a block to the number that routes it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = normalised(F.col(text_col))
    base = docs.select(F.col(id_col).alias("id"), text.cast("binary").alias("data"))
    blocks = base.select(
        "id", F.xxhash64("data").alias("version"), _cut(F.col("data"), block_bytes).alias("all")
    ).select("id", "version", F.size("all").cast("long").alias("blocks"), F.posexplode("all").alias("pos", "block"))
    level, named = 0, _name_blocks(blocks, digest)
    done = []
    while True:
        single = named.where(F.col("blocks") == 1)
        done.append(single.select("id", "version", F.lit(level).alias("level"), "name"))
        named = named.where(F.col("blocks") > 1)
        if named.isEmpty():
            break
        level, named = level + 1, _name_pairs(named)
    identity = done[0]
    for more in done[1:]:
        identity = identity.union(more)

    rows = base.select("id", F.xxhash64("data").alias("version"), F.sha2("data", 256).alias("text_sha256"))
    known = identity.distinct().select(F.col("id").alias("known_id"), F.col("version").alias("known"), "level", "name")
    found = rows.join(
        known, F.col("id").eqNullSafe(F.col("known_id")) & (F.col("version") == F.col("known"))
    ).select("id", "text_sha256", "level", "name").checkpoint()
    groups = (
        found.groupBy("level", "name")
        .agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
        .checkpoint()
    )
    keep_id = F.coalesce("least", "id")
    # A group too large for one task is split while the join is the last step, as it is here.
    return found.join(broadcast_if_small(groups), ["level", "name"], "left").select(
        F.col("id").alias("doc_id"),
        keep_id.alias("keep_id"),
        F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    ).checkpoint()
