"""Quality scores by attention-based multiple-instance learning.

Labels say whether a document is good, not which part of it makes it so.  So each
document is a bag of passages.  A network encodes every passage, gives it a gated
attention weight, and scores the weighted sum of its document's passages.  All of
it is learnt together from the labels of documents.

A passage is described by how often its kinds of characters follow each other and
how often its words repeat recent ones, which works in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a passage.
PASSAGE = 512
#: Words back to which a word is compared.
LAGS = 8
HIDDEN = 24
GATES = 12
#: Labelled documents per label to learn from, and passages of each, spread over its whole text.
SAMPLE_DOCUMENTS = 1500
SAMPLE_PASSAGES = 256
EPOCHS = 12
BATCH = 32
RATE = 0.01
#: Bytes whose passages are described at once.
PORTION = 1 << 21

#: Kinds of bytes: space, control, lower case, upper case, digit, beyond ASCII, and ten kinds of other characters.
_KINDS = np.array(
    [
        0 if c == 32 else 1 if c < 32 or c == 127 else 2 if 97 <= c <= 122 else 3 if 65 <= c <= 90
        else 4 if 48 <= c <= 57 else 5 if c > 127 else 6 + c % 10
        for c in range(256)
    ],
    np.int64,
)
_COUNT = 16
FEATURES = _COUNT * _COUNT + LAGS


class Network(NamedTuple):
    """Weights of the passage encoder, of the attention and its gate, and of the final score."""

    encode: np.ndarray
    encode_bias: np.ndarray
    attend: np.ndarray
    gate: np.ndarray
    weigh: np.ndarray
    score: np.ndarray
    score_bias: np.ndarray


def new_network(hidden: int = HIDDEN, gates: int = GATES, features: int = FEATURES, seed: int = 0) -> Network:
    """Random small weights, the same for the same seed."""
    draw = np.random.default_rng(seed)
    shapes = [(features, hidden), (hidden,), (hidden, gates), (hidden, gates), (gates,), (hidden,), (1,)]
    return Network(*(draw.normal(0, 1 / np.sqrt(shape[0]), shape) * (len(shape) > 1 or shape[0] > 1) for shape in shapes))


def describe(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(owners, features) of the passages of all texts, in portions; every text has one at least."""
    owners, parts, waiting = [], [], 0
    for owner, text in enumerate(texts):
        for start in range(0, max(1, len(text)), PASSAGE):
            owners.append(owner)
            parts.append(text[start : start + PASSAGE])
            waiting += PASSAGE
            if waiting >= PORTION:
                yield np.array(owners), _features(parts)
                owners, parts, waiting = [], [], 0
    if owners:
        yield np.array(owners), _features(parts)


def _features(parts: list[bytes]) -> np.ndarray:
    # Eight zeros after each passage, so that the start of its last word can be read as a number.
    data = np.frombuffer((b"\0" * 8).join([*parts, b""]) + b"\0" * 8, np.uint8)
    sizes = np.array([len(part) for part in parts])
    places = np.repeat(np.arange(len(parts)), sizes + 8)
    starts = np.cumsum(sizes + 8) - sizes - 8
    inside = np.arange(len(places)) - starts[places] < sizes[places]
    kinds = _KINDS[data[: len(places)]]
    pairs = np.flatnonzero(inside[1:] & inside[:-1])
    cells = (places[pairs] * _COUNT + kinds[pairs]) * _COUNT + kinds[pairs + 1]
    found = np.zeros((len(parts), FEATURES), np.float32)
    counts = np.bincount(cells, minlength=len(parts) * _COUNT**2).reshape(len(parts), -1)
    found[:, :-LAGS] = np.sqrt(counts / np.maximum(1, sizes - 1)[:, None])

    word = (kinds > 1) & inside
    first = np.flatnonzero(word & ~np.append(False, word[:-1]))
    lengths = np.flatnonzero(word & ~np.append(word[1:], False)) - first + 1
    # The first eight bytes stand for a word.
    heads = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)[first]).view("<u8").ravel()
    heads &= np.uint64(2**64 - 1) >> (64 - 8 * np.minimum(8, lengths)).astype(np.uint64)
    owners = places[first]
    total = np.maximum(1, np.bincount(owners, minlength=len(parts)))
    for lag in range(1, LAGS + 1):
        again = (heads[lag:] == heads[:-lag]) & (owners[lag:] == owners[:-lag])
        found[:, lag - 1 - LAGS] = np.bincount(owners[lag:][again], minlength=len(parts)) / total
    return found


def encode(network: Network, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Encoded passages, both halves of their gated attention, and how much each asks for."""
    hidden = np.maximum(features @ network.encode + network.encode_bias, 0)
    attended = np.tanh(hidden @ network.attend)
    gate = 1 / (1 + np.exp(-hidden @ network.gate))
    return hidden, attended, gate, (attended * gate) @ network.weigh


def pool(network: Network, owners: np.ndarray, hidden: np.ndarray, asked: np.ndarray, bags: int):
    """Shares of attention, weighted sums of passages, and each bag's probability of being good."""
    # The attention asked for is a bounded sum, so its exponent can't overflow.
    shares = np.exp(asked)
    shares /= np.bincount(owners, shares, bags)[owners]
    pooled = np.stack([np.bincount(owners, shares * column, bags) for column in hidden.T], axis=1)
    return shares, pooled, 1 / (1 + np.exp(-(pooled @ network.score + network.score_bias)))


def gradients(
    network: Network, owners: np.ndarray, features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Network:
    """Gradient of the weighted log-loss over the labels of bags."""
    hidden, attended, gate, asked = encode(network, features)
    shares, pooled, good = pool(network, owners, hidden, asked, len(labels))
    error = (good - labels) * weights
    to_pooled = np.outer(error, network.score)[owners]
    worth = (hidden * to_pooled).sum(axis=1)
    to_asked = shares * (worth - np.bincount(owners, shares * worth, len(labels))[owners])
    to_gated = np.outer(to_asked, network.weigh)
    to_attended = to_gated * gate * (1 - attended**2)
    to_gate = to_gated * attended * gate * (1 - gate)
    to_hidden = shares[:, None] * to_pooled + to_attended @ network.attend.T + to_gate @ network.gate.T
    to_hidden *= hidden > 0
    return Network(
        features.T @ to_hidden,
        to_hidden.sum(axis=0),
        hidden.T @ to_attended,
        hidden.T @ to_gate,
        (attended * gate).T @ to_asked,
        pooled.T @ error,
        error.sum(keepdims=True),
    )


def train(bags: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, epochs: int = EPOCHS) -> Network:
    """Fit a network to labelled bags of described passages by adaptive gradient steps."""
    network, draw, step = new_network(), np.random.default_rng(1), 0
    means, squares = [[np.zeros_like(part) for part in network] for _ in range(2)]
    for _ in range(epochs):
        order = draw.permutation(len(bags))
        for start in range(0, len(order), BATCH):
            chosen = order[start : start + BATCH]
            owners = np.repeat(np.arange(len(chosen)), [len(bags[k]) for k in chosen])
            features = np.concatenate([bags[k] for k in chosen]).astype(np.float64)
            found = gradients(network, owners, features, labels[chosen], weights[chosen] / len(chosen))
            step += 1
            for part, mean, square, slope in zip(network, means, squares, found):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                part -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def learn(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    documents: int = SAMPLE_DOCUMENTS,
    passages: int = SAMPLE_PASSAGES,
) -> Network:
    """Fit a network on at most ``documents`` documents per label, 1 for good and 0 for bad.

    The sample is drawn by a hash of the text, and each label weighs as much as it
    does among all labelled documents.  A longer document than ``passages``
    passages is learnt from evenly over its length.  Rows without an id or label
    are ignored; a document with both labels can be drawn for each.  A null text
    is empty.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    drawn = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("draw")).join(marks.distinct(), "id")
    totals = {row["label"]: row["count"] for row in drawn.groupBy("label").count().collect()}
    if not totals:
        return new_network()
    chosen = None
    for label in sorted(totals):
        some = drawn.where(F.col("label") == label).orderBy("draw", "id").limit(documents)
        chosen = some if chosen is None else chosen.union(some)
    # At most ``documents`` rows per label.
    chosen = F.broadcast(chosen.select("id", "label").distinct())

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                found = np.concatenate([features for _, features in describe([text.as_py()])])
                even = np.unique(np.linspace(0, len(found) - 1, min(passages, len(found))).astype(int))
                yield pa.record_batch(
                    [pa.array([label.as_py()]), pa.array([found[even].astype(np.float16).tobytes()])],
                    names=["label", "passages"],
                )

    rows = (
        docs.select(F.col(id_col).alias("id"), text.alias("text"))
        .join(chosen, "id")
        .select(F.col("label").cast("long").alias("label"), "text")
        .mapInArrow(bags, "label long, passages binary")
        .collect()
    )
    # A fixed order, whatever the order in which tasks end.
    rows.sort(key=lambda row: (row["passages"], row["label"]))
    marks = np.array([row["label"] for row in rows], np.float64)
    weights = np.ones(len(rows))
    for label, total in totals.items():
        weights[marks == label] = total / sum(totals.values()) * len(rows) / max(1, (marks == label).sum())
    return train([np.frombuffer(row["passages"], np.float16).reshape(-1, FEATURES) for row in rows], marks, weights)


def probabilities(network: Network, texts: list[bytes]) -> np.ndarray:
    """How likely each text is good, from all of its passages."""
    owners, hidden, asked = [], [], []
    for places, features in describe(texts):
        found, _, _, wish = encode(network, features)
        owners.append(places)
        hidden.append(found)
        asked.append(wish)
    if not owners:
        return np.zeros(0)
    return pool(network, *(np.concatenate(parts) for parts in (owners, hidden, asked)), len(texts))[2]


def score_quality(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row of ``docs``; the score is the probability of a good document.

    A null or empty text is one empty passage and is scored like any other.
    Repeated rows give repeated results.  Other columns are ignored.
    """
    light = Network(*(part.astype(np.float32) for part in network))
    shared = docs.sparkSession.sparkContext.broadcast(light)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = part.column(1).cast(pa.binary()).to_pylist()
                scores = probabilities(shared.value, texts).astype(np.float64)
                yield pa.record_batch([part.column(0), pa.array(scores)], names=["doc_id", "score"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).mapInArrow(
        score, "doc_id long, score double"
    )
