"""Language-model scores by masked pseudo-likelihood.

A small network looks at a window of characters on both sides of a masked one
and predicts it.  Trained on the whole corpus, it scores a document by masking
each of its characters in turn: the sum of their log-probabilities is high for
text like the rest of the corpus and low for noise.

The most frequent characters have a symbol each.  Any other is spelled by the
halves of its UTF-8 bytes, each of which is masked and predicted like a
character, so texts in every script are told apart.

Training goes in rounds, which share out the positions of all documents, so that
each position is learnt from once.  In a round, each task starts from the current
network and learns from its documents; then the networks are averaged by the
number of positions behind them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters with a symbol of their own.
CHARACTERS = 62
#: Symbols for half a byte, which spell all other characters.
HALVES = 16
HIDDEN = 32
#: Pairs of characters around the masked one, by the distance of their first character.
PAIRS = (-4, -2, 1, 3)
WINDOW = 4
ROUNDS = 2
BATCH = 512
RATE = 0.05
#: Characters scored at once.
PORTION = 4096


class Network(NamedTuple):
    """``alphabet`` and the weights; every pair position has a row per pair of symbols.

    The symbols are the alphabet, the halves of a byte and the edge of a text.
    """

    alphabet: np.ndarray
    pairs: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @property
    def symbols(self) -> int:
        return len(self.alphabet) + HALVES + 1

    def weights(self) -> list[np.ndarray]:
        return [self.pairs, self.bias, self.out, self.out_bias]


def new_network(alphabet: np.ndarray, hidden: int = HIDDEN, seed: int = 0) -> Network:
    """Random small weights, the same for the same alphabet."""
    draw, count = np.random.default_rng(seed), len(alphabet) + HALVES + 1
    return Network(
        np.sort(alphabet.astype(np.uint32)),
        draw.normal(0, 0.1, (len(PAIRS), count * count, hidden)).astype(np.float32),
        np.full(hidden, 0.1, np.float32),
        draw.normal(0, 0.1, (hidden, count)).astype(np.float32),
        np.zeros(count, np.float32),
    )


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)


def _spell(network: Network, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of characters, one for each of the alphabet and two per UTF-8 byte for others; how many each has."""
    sizes = np.ones(len(points), np.int64)
    known = np.full(max(points.max(initial=0), network.alphabet.max(initial=0)) + 1, -1, np.int32)
    known[network.alphabet] = np.arange(len(network.alphabet))
    at = known.take(points)
    rare = at < 0
    if not rare.any():
        return at, sizes
    others = points[rare]
    data = np.frombuffer(others.tobytes().decode("utf-32-le").encode(), np.uint8)
    sizes[rare] = 2 * (1 + (others > 0x7F) + (others > 0x7FF) + (others > 0xFFFF))
    symbols = np.repeat(at, sizes)
    symbols[symbols < 0] = len(network.alphabet) + np.stack([data >> 4, data & 15], axis=1).ravel()
    return symbols, sizes


def _encode(network: Network, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one row of symbols with edges between them; positions and owners of the symbols."""
    lowered = [(text or "").lower() for text in texts]
    spelled, sizes = _spell(network, _points("".join(lowered)))
    owners = np.repeat(np.arange(len(texts)), [len(text) for text in lowered])
    if len(spelled) > len(owners):
        owners = np.repeat(owners, sizes)
    places = np.arange(len(owners)) + WINDOW * (owners + 1)
    symbols = np.full(len(owners) + WINDOW * (len(texts) + 1), network.symbols - 1, np.int32)
    symbols[places] = spelled
    return symbols, places, owners


def _hidden(network: Network, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Twice the positive part of what the surrounding pairs add up to."""
    return _summed(network, [codes.take(places + offset) for offset in PAIRS])


def _summed(network: Network, around: Sequence[np.ndarray]) -> np.ndarray:
    """The same from the codes of the surrounding pairs, an array for each of ``PAIRS``."""
    total = np.tile(network.bias, (len(around[0]), 1))
    part = np.empty_like(total)
    for table, codes in zip(network.pairs, around):
        # Clipping changes no code, but lets NumPy write to ``part`` directly.
        total += table.take(codes, axis=0, out=part, mode="clip")
    total += np.abs(total, out=part)
    return total


def _pair_codes(network: Network, symbols: np.ndarray) -> np.ndarray:
    return symbols[:-1] * network.symbols + symbols[1:]


def log_likelihoods(network: Network, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the conditional log-probabilities of each text's characters, and their number."""
    symbols, places, owners = _encode(network, texts)
    codes = _pair_codes(network, symbols)
    sums, ones = np.zeros(len(texts)), np.ones(network.symbols, np.float32)
    for start in range(0, len(places), PORTION):
        here = places[start : start + PORTION]
        scores = _hidden(network, codes, here) @ network.out
        scores += network.out_bias
        scores -= scores[np.arange(len(here)), symbols[here]][:, None]
        # The masked symbol itself adds 1, so no sum is too small for a logarithm.
        with np.errstate(over="ignore"):
            total = np.minimum(np.exp(scores, out=scores) @ ones, np.finfo(np.float32).max)
        sums -= np.bincount(owners[start : start + PORTION], np.log(total), len(texts))
    return sums, np.array([len((text or "").lower()) for text in texts], np.int64)


def train(
    network: Network, texts: list[str | None], phase: int, rate: float = RATE, rounds: int = ROUNDS
) -> int:
    """Learn from the positions of the texts that fall to round ``phase``, in place; return how many."""
    symbols, places, _ = _encode(network, texts)
    codes = _pair_codes(network, symbols)
    chosen = places[phase % rounds :: rounds]
    # Neighbours in a batch come from all over the texts.
    chosen = chosen[np.random.default_rng(phase).permutation(len(chosen))]
    around = np.stack([codes.take(chosen + offset) for offset in PAIRS])
    masked = symbols.take(chosen)
    # NumPy adds up repeated places fast only in one dimension, and two numbers at once as a complex one.
    pair = np.float32 if len(network.bias) % 2 else np.complex64
    tables = network.pairs.reshape(len(PAIRS), -1).view(pair)
    cells = np.arange(tables.shape[1]).reshape(network.symbols**2, -1)
    for start in range(0, len(chosen), BATCH):
        here = around[:, start : start + BATCH]
        count = here.shape[1]
        hidden = _summed(network, here)
        # A row per symbol: sums over the rows are faster than sums along them.
        error = network.out.T @ hidden.T
        error += network.out_bias[:, None]
        error -= error.max(axis=0)
        np.exp(error, out=error)
        error /= error.sum(axis=0)
        error.reshape(-1)[masked[start : start + BATCH] * count + np.arange(count)] -= 1
        back = (network.out @ error).T * (hidden > 0)
        step = rate / np.sqrt(count)
        network.out[:] -= step * (error @ hidden).T
        network.out_bias[:] -= step * error.sum(axis=1)
        network.bias[:] -= step * back.sum(axis=0)
        back *= rate
        steps = np.ascontiguousarray(back).view(pair).reshape(-1)
        for table, rows in zip(tables, here):
            np.subtract.at(table, cells.take(rows, axis=0).reshape(-1), steps)
    return len(chosen)


def _in_portions(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def common_characters(texts: DataFrame, count: int = CHARACTERS) -> np.ndarray:
    """The ``count`` most frequent characters of a one-column table of texts, in lower case."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0x110000, np.int64)
        for part in _in_portions(batches):
            times = np.bincount(_points("".join(filter(None, part.column(0).to_pylist()))))
            total[: len(times)] += times
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["point", "times"])

    counts = texts.mapInArrow(tally, "point long, times long").groupBy("point").agg(F.sum("times").alias("times"))
    top = counts.orderBy(F.desc("times"), "point").limit(count).collect()
    return np.array([row["point"] for row in top], np.uint32)


def fit(docs: DataFrame, text_col: str = "text", rounds: int = ROUNDS, rate: float = RATE) -> Network:
    """Train a network on every text of ``docs``.

    Texts are learnt from where they lie, so a document's influence doesn't
    depend on any key.  The averages are combined in a tree between executors.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    context = docs.sparkSession.sparkContext
    network = new_network(common_characters(texts))
    for phase in range(rounds):
        shared = context.broadcast(network)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = shared.value
            own = Network(own.alphabet, *(weights.copy() for weights in own.weights()))
            seen = 0
            for part in _in_portions(batches):
                seen += train(own, part.column(0).to_pylist(), phase, rate, rounds)
            if seen:
                flat = np.concatenate([weights.ravel() for weights in own.weights()])
                yield pa.record_batch([pa.array([seen]), pa.array([flat.tobytes()])], names=["seen", "weights"])

        def weighted(row) -> tuple[int, np.ndarray]:
            return row["seen"], np.frombuffer(row["weights"], np.float32) * np.float64(row["seen"])

        learnt = texts.mapInArrow(learn, "seen long, weights binary").rdd.map(weighted)
        seen, total = learnt.treeAggregate(
            (0, 0.0), lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda a, b: (a[0] + b[0], a[1] + b[1]), depth=4
        )
        if not seen:
            break
        flat, weights, start = (total / seen).astype(np.float32), [], 0
        for old in network.weights():
            weights.append(flat[start : start + old.size].reshape(old.shape))
            start += old.size
        network = Network(network.alphabet, *weights)
    return network


def score_documents(
    docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, characters, log_likelihood, score) for every row of ``docs``.

    ``log_likelihood`` sums the natural logarithms over the whole text and
    ``score`` is their mean.  A null or empty text has the sum 0 and no score.
    Repeated rows give repeated results.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _in_portions(batches):
            sums, sizes = log_likelihoods(shared.value, part.column(1).to_pylist())
            yield pa.record_batch(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.float64())],
                names=["doc_id", "characters", "log_likelihood"],
            )

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    scored = chosen.mapInArrow(score, "doc_id long, characters long, log_likelihood double")
    return scored.withColumn("score", F.when(F.col("characters") > 0, F.col("log_likelihood") / F.col("characters")))
