"""Language identification by cross-parsing.

Labelled text of each language is indexed in a suffix automaton, which knows
every substring of it.  A document is then parsed once per language: from where
the last phrase ended, the next phrase is the longest match in the automaton.
Text in the automaton's own language needs few, long phrases; the language with
the fewest phrases, normalised by the size of its sample, wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Bound of the labelled text per language: documents sampled, characters indexed.
SAMPLE_DOCUMENTS = 64
SAMPLE_CHARACTERS = 40_000
#: A phrase ends at the latest after this many characters of a document.
PIECE = 1024
#: Pieces parsed side by side.
LANES = 8192


@cache
def _folded() -> np.ndarray:
    """Every code point, with a space in place of all that are no letters."""
    return np.array([point if chr(point).isalpha() else 32 for point in range(0x110000)], np.uint32)


def _letters(text: str) -> np.ndarray:
    """Lower-case code points with every run of other characters than letters as one space."""
    points = _folded()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    space = points == 32
    return points[~(space & np.concatenate(([True], space[:-1])))]


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``text``.

    State 0 is the start.
    """
    moves, link, length, last = [{}], [-1], [0], 0
    for char in text:
        state = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and char not in moves[at]:
            moves[at][char] = state
            at = link[at]
        if at >= 0:
            target = moves[at][char]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                split = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(char) == target:
                    moves[at][char] = split
                    at = link[at]
                link[target] = link[state] = split
        last = state
    return moves


@dataclass(frozen=True)
class LanguageModel:
    """The transitions of all automata in one table without empty rows.

    A state's transition by a symbol lies at the state's base plus the symbol,
    if that slot names the state as its owner.  Rows overlap, so the table grows
    with the transitions, whatever the size of the alphabet.  Where no match
    goes on, a new phrase begins in the state that ``first`` names.
    """

    languages: list[str]
    weights: np.ndarray
    alphabet: np.ndarray
    first: np.ndarray
    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray

    @property
    def width(self) -> int:
        """Number of symbols: the alphabet, one for other characters and one past the end of a text."""
        return len(self.alphabet) + 2


def _overlap(rows: list[list[int]], width: int) -> tuple[list[int], int]:
    """A base for each row of sorted symbols so that no two rows share a slot, and the number of slots."""
    bases, used = [0] * len(rows), bytearray(4 * width)
    several = sorted((k for k, row in enumerate(rows) if len(row) > 1), key=lambda k: -len(rows[k]))
    # Rows with a single symbol come last and fill the gaps.
    for group in several, [k for k, row in enumerate(rows) if len(row) == 1]:
        at = width
        for k in group:
            while True:
                if len(used) - at < 3 * width:
                    used += bytearray(len(used))
                at = used.find(0, at)
                start = at - rows[k][0]
                if not any(used[start + symbol] for symbol in rows[k]):
                    break
                at += 1
            for symbol in rows[k]:
                used[start + symbol] = 1
            bases[k] = start
    return bases, len(used)


def build_model(samples: dict[str, str]) -> LanguageModel:
    """Index one sample text per language; texts without letters are left out."""
    texts = {lang: "".join(map(chr, _letters(text).tolist())) for lang, text in sorted(samples.items())}
    texts = {lang: text for lang, text in texts.items() if text.strip()}
    alphabet = sorted(set("".join(texts.values())))
    width = len(alphabet) + 2
    symbol = {char: k for k, char in enumerate(alphabet)}
    first = np.zeros((len(texts), width), np.int32)
    rows: list[list[int]] = []
    owners, symbols, targets = [], [], []
    for row, text in zip(first, texts.values()):
        start, moves = len(rows), suffix_automaton(text)
        row[:] = start
        for char, state in moves[0].items():
            row[symbol[char]] = start + state
        rows.append([])
        for state, onward in enumerate(moves[1:], start + 1):
            rows.append(sorted(symbol[char] for char in onward))
            for char, target in onward.items():
                owners.append(state)
                symbols.append(symbol[char])
                targets.append(start + target)
    bases, slots = _overlap(rows, width)
    base, owner, target = np.array(bases, np.int32), np.full(slots, -1, np.int32), np.zeros(slots, np.int32)
    taken = base[owners] + np.array(symbols, np.int32) if owners else []
    owner[taken], target[taken] = owners, targets
    weights = np.array([math.log2(len(text) + 1) for text in texts.values()])
    return LanguageModel(list(texts), weights, np.array([ord(char) for char in alphabet], np.uint32), first, base, owner, target)


def _phrases(model: LanguageModel, pieces: list[np.ndarray]) -> np.ndarray:
    """Number of phrases of each piece in each language."""
    longest = max(map(len, pieces))
    end = model.width - 1
    symbols = np.full((len(pieces), longest), end, np.int64)
    for row, piece in zip(symbols, pieces):
        at = np.minimum(np.searchsorted(model.alphabet, piece), len(model.alphabet) - 1)
        row[: len(piece)] = np.where(model.alphabet[at] == piece, at, end - 1)
    states = np.repeat(model.first[:, end:], len(pieces), axis=1)
    counts = np.zeros(states.shape, np.int64)
    for column in np.ascontiguousarray(symbols.T):
        slots = model.base[states] + column
        goes_on = model.owner[slots] == states
        states = np.where(goes_on, model.target[slots], model.first[:, column])
        counts += ~goes_on & (column < end)
    return counts.T


def identify(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and score of each text.

    The score is the margin by which the best language needs fewer normalised
    phrases than the second, as a share of the second's; 1 if only one language
    is known.
    """
    counts = np.zeros((len(texts), len(model.languages)))
    pieces, owners, known = [], [], np.zeros(len(texts), bool)

    def parse() -> None:
        # Pieces of like length run side by side, so that short ones don't wait.
        order = np.argsort([len(piece) for piece in pieces], kind="stable")
        for part in np.array_split(order, max(1, len(order) // 1024)):
            np.add.at(counts, np.array(owners)[part], _phrases(model, [pieces[k] for k in part]))
        pieces.clear()
        owners.clear()

    for k, text in enumerate(texts):
        points = _letters(text or "")
        known[k] = bool(len(points)) and bool(model.languages)
        if known[k]:
            cut = [points[at : at + PIECE] for at in range(0, len(points), PIECE)]
            pieces += cut
            owners += [k] * len(cut)
        if len(pieces) >= LANES:
            parse()
    if pieces:
        parse()
    cost = counts * model.weights
    names = np.array([*model.languages, UNDETERMINED], object)
    best = np.where(known, cost.argmin(axis=1) if model.languages else 0, len(model.languages))
    if len(model.languages) > 1:
        first, second = np.sort(cost, axis=1)[:, :2].T
        score = np.where(known, 1 - first / np.maximum(second, 1e-9), 0.0)
    else:
        score = known.astype(float)
    return names[best].tolist(), score


def learn(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    documents: int = SAMPLE_DOCUMENTS,
    characters: int = SAMPLE_CHARACTERS,
) -> LanguageModel:
    """Fit a model on at most ``documents`` texts and ``characters`` characters per language.

    The sample is drawn by a hash of the text, so it doesn't depend on the order
    of rows, and equal texts are drawn once.  Rows without a label or text are
    ignored.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null and text is not null"
    )
    spread = 1 << 30
    draw = F.pmod(F.xxhash64("text"), F.lit(spread))
    # A share of each language, a few times larger than needed, before the texts are read and sorted.
    shares = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct(draw).alias("n")).collect()}
    if not shares:
        return build_model({})
    limits = F.create_map(
        *[F.lit(x) for lang, n in shares.items() for x in (lang, min(spread, 4 * documents * spread // n + 1))]
    )
    first = Window.partitionBy("lang").orderBy("draw", "text")
    chosen = (
        rows.withColumn("draw", draw)
        .where(F.col("draw") < limits[F.col("lang")])
        .dropDuplicates(["lang", "draw", "text"])
        .withColumn("rank", F.row_number().over(first))
        .where(F.col("rank") <= documents)
        .select("lang", "rank", F.substring("text", 1, characters).alias("text"))
        .collect()
    )
    samples: dict[str, str] = {}
    for row in sorted(chosen, key=lambda r: (r["lang"], r["rank"])):
        samples[row["lang"]] = f"{samples.get(row['lang'], '')} {row['text']}"[: characters + 1]
    return build_model(samples)


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, from its whole text.

    A null text, one without letters and any text under an empty model are
    ``und`` with score 0.  Ties go to the first language by name.  Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                names, scores = identify(shared.value, part.column(1).to_pylist())
                yield pa.record_batch(
                    [part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=["doc_id", "lang_pred", "score"],
                )

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(predict, "doc_id long, lang_pred string, score double")
