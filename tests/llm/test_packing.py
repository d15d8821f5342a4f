import random

import numpy as np

from marktrail.llm import bpe
from marktrail.llm.packing import best_fit, pack_texts, pack_tokens, unpack
from tests.llm.builders import documents, prose


def plain_best_fit(lengths, most):
    """Look through all rows for the least room that suffices."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda k: rooms[k])] -= length
        else:
            rooms.append(most - length)
    return sorted(rooms)


def test_best_fit_equals_a_search_of_all_rows():
    draw = random.Random(1)
    for _ in range(300):
        most = draw.randrange(1, 40)
        lengths = [draw.randrange(1, most + 1) for _ in range(draw.randrange(60))]
        rows = best_fit(lengths, most)
        assert sorted(k for row in rows for k in row) == list(range(len(lengths)))
        assert sorted(most - sum(lengths[k] for k in row) for row in rows) == plain_best_fit(lengths, most)


def test_documents_come_back_whole(spark):
    draw = random.Random(2)
    docs = {k: [draw.randrange(1000) for _ in range(draw.choice([1, 3, 9, 30, 200]))] for k in range(200)}
    rows = [*docs.items(), (500, []), (501, None), (None, [7, 8]), (0, docs[0])]
    table = spark.createDataFrame([(k, v, "x") for k, v in rows], "doc_id long, ids array<int>, positions string")
    back, slots = {}, 0
    for row in pack_tokens(table, 1000, row_tokens=16, matrix_rows=4).collect():
        matrix = row.asDict()
        ids = np.frombuffer(row["ids"], "<u2").reshape(row["rows"], 16)
        positions = np.frombuffer(row["positions"], "<u2")
        ends = row["cu_seqlens"]
        assert ends[0] == 0 and ends[-1] == ids.size and row["rows"] <= 4
        for a, b in zip(ends, ends[1:]):
            assert positions[a:b].tolist() == list(range(b - a)) and a // 16 == (b - 1) // 16
        slots += ids.size - int((ids == 1000).sum())
        for doc, start, part in unpack(matrix):
            back.setdefault((doc, start), []).append(part)
    assert slots == sum(len(ids or []) for _, ids in rows)
    for doc, ids in {**docs, None: [7, 8]}.items():
        copies = 2 if doc == 0 else 1
        assert [back[doc, start] for start in range(0, len(ids), 16)] == [[ids[k : k + 16]] * copies for k in range(0, len(ids), 16)]


def test_large_vocabularies_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [70_000, 5])], "doc_id long, ids array<int>")
    (row,) = pack_tokens(table, 100_000).collect()
    assert list(unpack(row.asDict())) == [(1, 0, [70_000, 5])]
    assert pack_tokens(table.limit(0), 10).collect() == []


def test_texts_are_encoded_and_packed(spark):
    docs = documents(spark, [(1, prose(1, 500)), (2, None), (3, ""), (4, "short")])
    back = {}
    for row in pack_texts(docs, row_tokens=100).collect():
        for doc, start, ids in unpack(row.asDict()):
            back.setdefault(doc, {})[start] = ids
    wanted = {row["doc_id"]: row["ids"] for row in bpe.encode_texts(docs).collect() if row["ids"]}
    assert {doc: sum((parts[k] for k in sorted(parts)), []) for doc, parts in back.items()} == wanted
