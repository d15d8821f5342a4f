import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marktrail.llm.exact_dedup import exact_duplicates
from tests.llm.builders import documents, prose

LONG = prose(1, 9000)
TEXTS = [
    (1, "one  two\tthree"),
    (2, "one two three"),
    (3, None),
    (4, ""),
    (5, " "),
    (6, "\n\t "),
    (7, LONG),
    (8, LONG.replace(" ", "\n")),
    (9, LONG + "!"),
    (10, "!" + LONG),
    (11, "é" * 700),
    (12, "é" * 700),
    (13, "non breaking"),
    (14, "non breaking"),
    (-3, "one two three"),
]


def expected(texts):
    groups = defaultdict(list)
    for key, text in texts:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(key)
    return sorted(
        (key, min(keys), len(keys), key == min(keys), hashlib.sha256(text.encode()).hexdigest())
        for text, keys in groups.items()
        for key in keys
    )


@pytest.mark.parametrize("block_bytes", [64, 8192])
def test_groups_are_those_of_equal_normalised_texts(spark, block_bytes):
    found = exact_duplicates(documents(spark, TEXTS), block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect())) == expected(TEXTS)


def test_blocks_that_share_a_digest_stay_apart(spark):
    found = exact_duplicates(documents(spark, TEXTS), block_bytes=1024, digest=lambda block: F.length(block).cast("long"))
    assert sorted(map(tuple, found.collect())) == expected(TEXTS)


def test_repeated_rows_ids_with_two_texts_and_null_ids(spark):
    found = exact_duplicates(documents(spark, [(1, "a"), (1, "a"), (2, "a"), (5, "x"), (5, "y"), (None, "a"), (None, "z")]))
    rows = sorted((tuple(row)[:4] for row in found.collect()), key=str)
    assert rows == sorted(
        [(1, 1, 4, True), (1, 1, 4, True), (2, 1, 4, False), (5, 5, 1, True), (5, 5, 1, True), (None, 1, 4, False), (None, None, 1, True)],
        key=str,
    )


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []
