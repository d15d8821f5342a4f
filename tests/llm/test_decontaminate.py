import random

from marktrail.llm.decontaminate import find_contained, shingles, sketch_width, words
from tests.llm.builders import documents, prose


def by_all_pairs(docs, items, threshold=0.8):
    found = set()
    for doc_id, text in docs:
        for item_id, item in items:
            width = min(5, len(words(item)))
            wanted = shingles(words(item), width) if width else set()
            share = len(wanted & shingles(words(text), width)) / len(wanted) if wanted else 0
            if share >= threshold and text is not None and doc_id is not None:
                found.add((doc_id, item_id, len(wanted), share))
    return found


def test_finds_what_comparing_all_pairs_finds(spark):
    draw = random.Random(4)
    items = [(k, prose(k, 8 + 3 * k)) for k in range(25)]
    items += [(50, None), (51, ""), (52, "two words"), (53, "?!"), (1, items[1][1]), (None, prose(99, 30))]
    docs = [(1, None), (2, ""), (3, "Two, WORDS!"), (4, "two words more"), (5, prose(500, 20_000)), (None, items[3][1])]
    for k, (_, item) in enumerate(items[:25], 100):
        changed = item.upper().split()
        for _ in range(draw.choice([0, 0, 1, 1, 2])):
            changed[draw.randrange(len(changed))] = "other"
        docs.append((k, f"{prose(k, 2000)}\n{', '.join(changed)} {prose(k + 1, 300)}"))
    # Short items inside long texts, and words of them that aren't together.
    items += [(60, "alphaly"), (61, "France is Paris."), (62, "one two three four")]
    docs += [(300, prose(7, 900) + " France, is PARIS " + prose(8, 900)), (301, "France is not Paris; one two three, four")]
    docs += [docs[-1], (200, items[-1][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = find_contained(documents(spark, docs), table).collect()
    assert len(found) == len(set(found)) and len(found) > 10
    assert set(map(tuple, found)) == by_all_pairs(docs, items)


def test_sketches_are_wider_than_the_shingles_that_may_be_missing():
    for count in range(1, 3000):
        width = sketch_width(count, 0.8)
        assert width == count or count - width < 0.8 * count


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, prose(1, 9))], "item_id long, text string")
    assert find_contained(documents(spark, [(1, prose(1, 9))]), none).collect() == []
    assert find_contained(documents(spark, []), some).collect() == []
