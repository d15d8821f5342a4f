"""Small document tables made up for the tests."""

import random

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra=""):
    """Rows of (id, text) or (id, text, lang) as a documents table.

    The extra columns have names that operators use inside.
    """
    names = ["id", "name", "digest", "bits", "block", "hash", "ids", "rank"]
    schema = DOCUMENT + "".join(f", {name} string" for name in names)
    rows = [
        (row[0], row[1], row[2] if len(row) > 2 else None, None, None if row[1] is None else len(row[1]), *names)
        for row in texts
    ]
    return spark.createDataFrame(rows, schema)


def prose(seed, count, vocabulary="alpha beta gamma delta river stone cloud paper green seven"):
    """Random words, different for each seed."""
    draw = random.Random(seed)
    words = [a + b for a in vocabulary.split() for b in ("", "s", "ing", "ly", "er")]
    return " ".join(draw.choice(words) for _ in range(count))
