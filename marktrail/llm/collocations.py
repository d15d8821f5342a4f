"""Collocations: phrases whose words occur together more often than apart.

Frequent phrases are found as Toivonen's algorithm finds frequent sets.  Phrases
that are frequent in a sample, by a lowered threshold, are proposed.  One pass
over all texts counts them exactly, together with their negative border: the
phrases that were not proposed although all their parts were.  Where a border
phrase turns out to be frequent, longer phrases can be too, so another pass counts
those that its discovery adds, until none is missing.  The sample decides only
how many passes are needed, never the result.

What was proposed is sent to the tasks as a bitmap of hashes of bounded size.
Phrases that share a bit with a proposed one are counted as well, which costs
time but changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marktrail.functions.joins import hot_keys_split
from marktrail.llm.bitmaps import bitmap, holds
from marktrail.session import ensure_checkpoint_dir

#: Characters that end a piece of text; no phrase goes beyond them.
SEPARATORS = b".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"
MAX_WORDS = 3
MIN_COUNT = 10
COVERED_PERCENT = 50
TOP = 2000
SAMPLE_SHARE = 0.25
#: The sample's threshold as a share of what a phrase of ``min_count`` should reach there.
LOWERED = 0.8
#: Parts into which each language is split before its best phrases are ranked.
RANK_PARTS = 64

_BREAK = b"."
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + SEPARATORS, b"abcdefghijklmnopqrstuvwxyz " + _BREAK * len(SEPARATORS)
)
_COUNTED = "lang string, phrase string, times long, known boolean"
_EVERYTHING = np.full(1, 255, np.uint8)


def _follow(codes, more):
    """Hash of a phrase from those of its beginning and its last word."""
    return (codes << np.uint64(7) | codes >> np.uint64(57)) ^ more


def _ages(codes: np.ndarray, proposed: list[np.ndarray]) -> np.ndarray:
    """Number of the first bitmap that holds each hash, or how many there are."""
    ages = np.full(len(codes), len(proposed), np.uint8)
    for age in reversed(range(len(proposed))):
        ages[holds(proposed[age], codes)] = age
    return ages


def _count_portion(
    lang: str, coded: pa.DictionaryArray, carried: int, proposed: list[np.ndarray], max_words: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(phrases, times, known) per length for the phrases that fall to the latest bitmap.

    The first ``carried`` tokens were part of the portion before, so phrases that
    end there were counted with it.
    """
    words, ids = coded.dictionary, coded.indices.to_numpy()
    latest, size = len(proposed) - 1, len(words)
    start = np.uint64(xxhash.xxh64_intdigest(lang, 42))
    hashes = np.array([xxhash.xxh64_intdigest(word, 42) for word in words.to_pylist()], np.uint64)
    spread = hashes[ids]
    inside = ids != words.index(_BREAK).as_py()
    within, keys, codes = inside, ids.astype(np.int64), _follow(start, spread)
    # Words have no parts to wait for, so the first bitmap counts them all.
    due = np.full(len(ids), latest == 0)
    for length in range(1, max_words + 1):
        if length > 1:
            ages = _ages(codes, proposed)
            # A phrase is counted once all of its parts are proposed.
            due = np.maximum(ages[:-1], ages[1:]) == latest
            within = within[:-1] & inside[length - 1 :]
            codes = _follow(codes[:-1], spread[length - 1 :])
            keys = keys[:-1] * size + ids[length - 1 :]
        chosen = within & due
        chosen[: max(0, carried - length + 1)] = False
        distinct, times = np.unique(keys[chosen], return_counts=True)
        parts = []
        for _ in range(length):
            distinct, part = np.divmod(distinct, size)
            parts.insert(0, part)
        phrases = pc.binary_join_element_wise(*[words.take(pa.array(part)) for part in parts], b" ")
        known = np.ones(len(times), bool)
        if length < max_words:
            code = start
            for part in parts:
                code = _follow(code, hashes[part])
            known = _ages(code, proposed) <= latest
        yield phrases, times, known


def _portions(texts: list[bytes], size: int, overlap: int) -> Iterator[tuple[pa.DictionaryArray, int]]:
    """Words and breaks of the texts, about ``size`` bytes at a time.

    Each portion starts with the last ``overlap`` tokens of the one before; their
    number comes with it.
    """
    data = (b" . ".join([b"", *texts, b""])).translate(_PLAIN).replace(_BREAK, b" . ")
    start, tail = 0, []
    while start < len(data):
        end = data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        tokens = [*tail, *data[start:end].split()]
        start, carried = end, len(tail)
        tail = tokens[-overlap:] if overlap else []
        # A break closes the portion, so that its words always include one.
        coded = pa.array([*tokens, _BREAK], pa.binary()).dictionary_encode()
        # Single words take far more memory than their codes.
        del tokens
        yield coded, carried


def count_phrases(texts: DataFrame, proposed: list[np.ndarray], max_words: int) -> DataFrame:
    """Count the phrases of (lang, text) that the latest bitmap of ``proposed`` adds.

    Returns (lang, phrase, times, known); ``known`` tells whether the phrase was
    proposed itself.  With the first bitmap, the empty phrase counts all words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(proposed)
    # Every word takes two bytes or more, so a phrase's words fit one number of 63 bits.
    size = 2 ** min(22, 63 // max_words + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        waiting = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, own in held.items():
                for coded, carried in _portions(own, size, max_words - 1):
                    for length, (phrases, times, known) in enumerate(
                        _count_portion(lang, coded, carried, shared.value, max_words)
                    ):
                        if not length and len(times):
                            phrases = pa.concat_arrays([phrases, pa.array([b""])])
                            times, known = np.append(times, times.sum()), np.append(known, True)
                        names = pa.array([lang]).take(pa.array(np.zeros(len(times), np.int64)))
                        yield pa.record_batch(
                            [names, phrases.cast(pa.string()), pa.array(times, pa.int64()), pa.array(known)],
                            names=["lang", "phrase", "times", "known"],
                        )

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                held.setdefault(lang, []).append(text.as_py())
                waiting += len(held[lang][-1])
                if waiting >= size:
                    yield from counted()
                    held, waiting = {}, 0
        yield from counted()

    return (
        texts.select("lang", "text")
        .mapInArrow(count, _COUNTED)
        .groupBy("lang", "phrase")
        .agg(F.sum("times").alias("times"), F.max("known").alias("known"))
    )


def _code():
    """The hash of columns ``lang`` and ``phrase`` that tasks compute word by word."""
    return F.aggregate(
        F.transform(F.split("phrase", " "), lambda word: F.xxhash64(word)),
        F.xxhash64("lang"),
        lambda codes, more: F.shiftleft(codes, 7).bitwiseOR(F.shiftrightunsigned(codes, 57)).bitwiseXOR(more),
    )


def frequent_phrases(
    texts: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    sample_share: float = SAMPLE_SHARE,
) -> DataFrame:
    """(lang, phrase, times) for every phrase of (lang, text) that occurs ``min_count`` times or more.

    Counts are exact.  The empty phrase holds a language's number of words.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    lowered = max(1, int(LOWERED * sample_share * min_count))
    sample = count_phrases(texts.sample(sample_share, seed=7), [_EVERYTHING], max(1, max_words - 1))
    missing = sample.where((F.col("times") >= lowered) & (F.col("phrase") != "")).select("lang", "phrase").checkpoint()
    proposed, passes = [], []
    while not passes or not missing.isEmpty():
        proposed.append(bitmap(missing, _code()))
        counted = count_phrases(texts, proposed, max_words)
        passes.append(counted.where((F.col("times") >= min_count) | (F.col("phrase") == "")).checkpoint())
        missing = passes[-1].where(~F.col("known"))
    found = passes[0]
    for more in passes[1:]:
        found = found.union(more)
    return found.drop("known")


def _part(words, first, count):
    return F.array_join(F.slice(words, first, count), " ")


def _scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Candidates with ``score``, ``l`` and ``r`` of their weakest cut."""
    cuts = candidates.select(
        "lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    ).select(
        "lang",
        "phrase",
        "a",
        "k",
        _part("words", F.lit(1), F.col("k")).alias("left"),
        _part("words", F.col("k") + 1, F.size("words")).alias("right"),
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r"))
    a, l, r = (F.col(name).cast("decimal(19,0)") for name in ("a", "l", "r"))
    return (
        cuts.join(left, ["lang", "left"])
        .join(right, ["lang", "right"])
        .withColumn("squared", a * a * F.lit(1_000_000))
        .withColumn("apart", l * r)
        .select("lang", "phrase", "a", F.struct(F.expr("squared div apart").alias("score"), "k", "l", "r").alias("cut"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min("cut").alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def _covered(candidates: DataFrame) -> DataFrame:
    """(lang, phrase, longer): the count of the most frequent longer candidate around a phrase."""
    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> "
        "transform(sequence(1, size(words) - n + 1), at -> array_join(slice(words, at, n), ' '))))"
    )
    return (
        candidates.where(F.size("words") > 2)
        .select("lang", "a", F.explode(inner).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    covered_percent: int = COVERED_PERCENT,
    top: int = TOP,
    sample_share: float = SAMPLE_SHARE,
) -> DataFrame:
    """The ``top`` collocations of each language, best first.

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into words
    at spaces and tabs; A-Z count as lower case.  A phrase of 2 to ``max_words``
    words that occurs ``a`` times within pieces scores ``1000000 * a * a / (l * r)``,
    rounded down, where ``l`` and ``r`` count its two parts at the cut with the
    lowest score.  Phrases inside a longer one with at least ``covered_percent``
    percent of their count are left out.

    Returns (lang, rank, phrase, a, l, r, n, score); ``n`` is the language's number
    of words.  Equal scores are ranked by count, then by phrase.  Every row of
    ``docs`` counts, repeated ones too.  A null text has no words and a null
    language is ``und``.  Other columns are ignored.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    counts = frequent_phrases(texts, max_words, min_count, sample_share)
    totals = counts.where("phrase = ''").groupBy("lang").agg(F.sum("times").alias("n"))
    candidates = counts.select(
        "lang", "phrase", F.col("times").alias("a"), F.split("phrase", " ").alias("words")
    ).where(F.size("words") > 1)
    with hot_keys_split(docs.sparkSession):
        scored = _scored(candidates, counts).join(_covered(candidates), ["lang", "phrase"], "left").where(
            F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
        ).checkpoint()
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    # First the best of each part, so that no task ranks a whole language.
    return (
        scored.withColumn("part", part)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best)))
        .where(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
        .where(F.col("rank") <= top)
        .join(F.broadcast(totals), "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
