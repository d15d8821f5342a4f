"""Spelling variants: words one edit apart, grouped under their most frequent form.

Letters are hashed to a few symbols, which reduces every word to a short code of
symbols.  Words one edit apart have reduced words at most one edit apart.  So all
edits of a reduced word are generated, a small number as the alphabet is small,
and joined with the reduced words that exist.  What meets is compared letter by
letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktrail.llm.bitmaps import bitmap, holds
from marktrail.session import ensure_checkpoint_dir

MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times as frequent a form must be as its variant.
RATIO = 10
SYMBOLS = 8
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 300_000
#: Words whose edits are generated at once.
PORTION = 2_000

#: Letters in Latin-1, A-Z in lower case; all else is a space.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256)
)
#: A place's weight in the code of a reduced word: powers of an odd number, modulo 2**64.
_BASE = 0x9E3779B97F4A7C15


def words_of(text: str) -> bytes:
    """The words of a text in Latin-1, with spaces between them."""
    return text.encode("latin-1", "replace").translate(_LETTERS)


def vocabulary(
    docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """(word, n) for words of at least ``min_length`` letters that occur ``min_count`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in held]
            return pa.record_batch([pa.array(words, pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update([word for word in words_of(text.as_py()).split() if len(word) >= min_length])
                if len(held) > HELD_WORDS:
                    yield counted()
                    held.clear()
        yield counted()

    texts = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    counts = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _powers(count: int) -> np.ndarray:
    powers = np.ones(count, np.uint64)
    powers[1:] = _BASE
    return np.multiply.accumulate(powers)


def reduced(words: np.ndarray, symbols: int) -> np.ndarray:
    """Symbols from 1 of letters given by their code points."""
    mixed = words.astype(np.uint64) * np.uint64(_BASE) >> np.uint64(40)
    return mixed % np.uint64(symbols) + np.uint64(1)


def codes(places: np.ndarray) -> np.ndarray:
    """One number per reduced word; the rows of ``places`` are words of one length."""
    return (places * _powers(places.shape[1] + 1)[1:]).sum(axis=1, dtype=np.uint64)


def edits(places: np.ndarray, symbols: int) -> np.ndarray:
    """Codes of all reduced words at most one edit from each row, some more than once."""
    rows, length = places.shape
    powers = _powers(length + 2)
    none = np.zeros((rows, 1), np.uint64)

    def rest(moved: int) -> np.ndarray:
        """What the places from each one on add to a code when they all move on by ``moved``."""
        weighted = places * powers[1 + moved : 1 + moved + length]
        return np.concatenate([np.cumsum(weighted[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1], none], axis=1)

    stay = rest(0)
    before = stay[:, :1] - stay
    new = powers[1:, None] * np.arange(1, symbols + 1, dtype=np.uint64)
    deleted = before[:, :-1] + rest(-1)[:, 1:]
    replaced = (before[:, :-1] + stay[:, 1:])[:, :, None] + new[:-1]
    inserted = (before + rest(1))[:, :, None] + new
    return np.concatenate([deleted, replaced.reshape(rows, -1), inserted.reshape(rows, -1)], axis=1)


def _by_length(words: list[str], symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and reduced words of all words of one length, in portions."""
    lengths = np.array([len(word) for word in words], np.int64)
    for length in np.unique(lengths):
        chosen = np.flatnonzero(lengths == length)
        # Long words have more edits, so fewer of them are taken at once.
        step = max(1, PORTION * 16 // int(length))
        for start in range(0, len(chosen), step):
            at = chosen[start : start + step]
            letters = "".join([words[k] for k in at]).encode("utf-32-le")
            yield at, reduced(np.frombuffer(letters, np.uint32).reshape(len(at), length), symbols)


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """(word, n, near, near_n) for every two of the distinct words that are one edit apart, both ways."""

    def reduce_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(len(batch), np.uint64)
            for at, places in _by_length(batch.column(0).to_pylist(), symbols):
                found[at] = codes(places)
            yield pa.record_batch(
                [pa.array(found.view(np.int64)), batch.column(0), batch.column(1)], names=["code", "near", "near_n"]
            )

    known = words.select("word", "n").mapInArrow(reduce_words, "code long, near string, near_n long").checkpoint()
    shared = words.sparkSession.sparkContext.broadcast(bitmap(known, F.col("code")))

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, places in _by_length(batch.column(0).to_pylist(), symbols):
                variants = np.sort(edits(places, symbols), axis=1)
                fresh = holds(shared.value, variants)
                fresh[:, 1:] &= variants[:, 1:] != variants[:, :-1]
                rows, _ = np.nonzero(fresh)
                own = batch.take(pa.array(at[rows]))
                yield pa.record_batch(
                    [pa.array(variants[fresh].view(np.int64)), own.column(0), own.column(1)], names=["code", "word", "n"]
                )

    generated = known.select("near", "near_n").mapInArrow(generate, "code long, word string, n long")
    return generated.join(known, "code").where(F.levenshtein("word", "near", 1) == 1).drop("code")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every row of (word, form), following forms to the last.

    Every form is more frequent than its variant by a factor, so chains are short.
    Each round doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward, "root", "left").checkpoint()
        if further.where("next is not null").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(
    docs: DataFrame,
    text_col: str = "text",
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: int = RATIO,
    symbols: int = SYMBOLS,
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower
    case.  Those of at least ``min_length`` letters that occur ``min_count`` times
    (``n``) or more are compared.  ``n_near`` counts the words that differ by one
    inserted, deleted or replaced letter.  The most frequent of them, of equals the
    first in code-point order, is the word's ``form`` if it is at least ``ratio``
    times as frequent.  ``root`` is the last form reached over forms, or the word
    itself.  Null texts have no words; repeated rows count each time.  Other
    columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = vocabulary(docs, text_col, min_length, min_count).checkpoint()
    near = near_words(words, symbols).select("word", "n", F.struct((-F.col("near_n")).alias("less"), "near").alias("near"))
    alone = words.select("word", "n", F.lit(None).cast(near.schema["near"].dataType).alias("near"))
    best = near.union(alone).groupBy("word", "n").agg(F.count("near").alias("n_near"), F.min("near").alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    found = best.select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        "n_near",
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
