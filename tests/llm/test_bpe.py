import os
import random

import pytest
import tiktoken

from marktrail.llm import bpe
from tests.llm.builders import documents, prose

TEXTS = [
    "",
    "  \n\n x",
    "\x00a\x00",
    "日本語のテキスト🙂👩‍👩‍👧",
    "a" * 3000 + " " * 500 + "b",
    "don't we'LL I'll",
    "<|endoftext|>",
    "ﷺ▁ ▁▁x丠乡",
    "\r\n\t  12345 ½",
    prose(1, 30_000),
]


@pytest.fixture(scope="module")
def reference():
    with open(bpe.default_rank_file(), "rb") as source:
        tokens = bpe.parse_ranks(source.read())
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_tiktoken_and_decode_to_the_text(spark, reference):
    draw = random.Random(2)
    noise = ["".join(draw.choice(" aeiouthns'.\n é漢7") for _ in range(150)) for _ in range(100)]
    texts = dict(enumerate(TEXTS + noise))
    rows = bpe.decode_ids(bpe.encode_texts(documents(spark, texts.items()))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == reference.encode_ordinary(texts[row["doc_id"]])
        assert bytes(row["data"]) == texts[row["doc_id"]].encode()


def test_null_texts_repeated_rows_and_empty_tables(spark):
    rows = bpe.decode_ids(bpe.encode_texts(documents(spark, [(1, None), (2, "a"), (2, "a"), (None, "a")]))).collect()
    assert sorted((row["doc_id"] or 0, len(row["ids"]), bytes(row["data"])) for row in rows) == [
        (0, 1, b"a"),
        (1, 0, b""),
        (2, 1, b"a"),
        (2, 1, b"a"),
    ]
    assert bpe.encode_texts(documents(spark, [])).collect() == []


def test_null_and_empty_ids_decode_to_nothing(spark):
    rows = bpe.decode_ids(spark.createDataFrame([(1, None), (2, []), (3, [64, 64])], "doc_id long, ids array<int>"))
    with open(bpe.default_rank_file(), "rb") as source:
        token = bpe.parse_ranks(source.read())[64]
    assert sorted((row["doc_id"], row["ids"], bytes(row["data"])) for row in rows.collect()) == [
        (1, [], b""),
        (2, [], b""),
        (3, [64, 64], token * 2),
    ]


def test_a_small_vocabulary_merges_by_rank():
    tokens = [bytes([byte]) for byte in range(256)] + [b"ab", b"bc", b"abc", b" ab"]
    encoder = bpe.ByteBpe(tokens)
    assert encoder.encode("abc") == [258]
    assert encoder.encode("bcab") == [257, 256]
    assert encoder.encode("x ab") == [120, 259]
    assert encoder.decode([258, 120]) == b"abcx"


def test_latin_texts_are_split_like_any_other():
    encoder = bpe.ByteBpe([bytes([byte]) for byte in range(256)])
    draw = random.Random(9)
    for _ in range(2000):
        text = "".join(draw.choice([chr(draw.randrange(256)), draw.choice(" 'sdll\n")]) for _ in range(40))
        assert encoder.split(text) == encoder.split_any(text)


def test_the_rank_file_is_found_by_the_environment():
    assert os.path.exists(bpe.default_rank_file())
