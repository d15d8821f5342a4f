import numpy as np

from marktrail.llm import quality
from tests.llm.builders import documents, prose


def test_gradient_equals_differences_of_the_loss():
    draw = np.random.default_rng(3)
    network = quality.new_network(hidden=5, gates=3, features=7)
    owners, features = np.array([0, 0, 0, 1, 2, 2]), draw.normal(size=(6, 7))
    labels, weights = np.array([1.0, 0.0, 1.0]), np.array([0.5, 2.0, 1.0])

    def loss():
        hidden, _, _, asked = quality.encode(network, features)
        good = quality.pool(network, owners, hidden, asked, 3)[2]
        return -(weights * (labels * np.log(good) + (1 - labels) * np.log(1 - good))).sum()

    for part, slope in zip(network, quality.gradients(network, owners, features, labels, weights)):
        for at in np.ndindex(part.shape):
            before = part[at]
            part[at] = before + 1e-5
            above = loss()
            part[at] = before - 1e-5
            assert abs((above - loss()) / 2e-5 - slope[at]) < 1e-6
            part[at] = before


def test_portions_describe_the_same_passages(monkeypatch):
    texts = [b"some words\tsome words", b"", b"x " * 3000, "é".encode() * 700]
    whole = list(quality.describe(texts))
    monkeypatch.setattr(quality, "PORTION", 1)
    parts = list(quality.describe(texts))
    assert len(whole) == 1 and len(parts) == 1 + 1 + 12 + 3
    for at in (0, 1):
        assert np.array_equal(np.concatenate([part[at] for part in parts]), whole[0][at])
    assert whole[0][1][0, quality.FEATURES - quality.LAGS + 1] == 0.5


def test_one_bad_passage_in_a_long_text_is_found(spark):
    """Labels mark documents; made-up shouting somewhere in one makes it bad."""

    def table(ids):
        return [(k, prose(k, 400) + (" " + prose(k, 90).upper() if k % 3 == 0 else "") + " " + prose(-k, 400)) for k in ids]

    docs = documents(spark, [*table(range(150)), (900, None), (None, "no id")])
    labels = [(k, int(k % 3 > 0), 0) for k in range(150)] + [(901, 1, 0), (900, None, 0), (None, 1, 0)]
    network = quality.learn(docs, spark.createDataFrame(labels, "doc_id long, quality int, label int"))
    odd = [(500, None), (501, ""), (502, prose(5, 40_000)), (502, prose(5, 40_000)), (None, "x")]
    found = quality.score_quality(documents(spark, [*table(range(200, 290)), *odd]), network).collect()
    scores = {row["doc_id"]: row["score"] for row in found}
    assert len(found) == 95 and all(0 <= row["score"] <= 1 for row in found)
    assert all((scores[k] > 0.5) == (k % 3 > 0) for k in range(200, 290))


def test_empty_tables(spark):
    docs, labels = documents(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    network = quality.learn(docs, labels)
    assert quality.score_quality(docs, network).collect() == []
    assert quality.score_quality(documents(spark, [(1, "text")]), network).count() == 1
