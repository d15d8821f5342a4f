import math
import random
import re

from marktrail.operators.keyword_suggestions import suggest_keywords

JUDGED = "category string, id string, title string, outlier boolean"


def suggest(spark, rows, searches):
    found = suggest_keywords(
        spark.createDataFrame(rows, JUDGED), spark.createDataFrame(searches, "category string, search_terms string")
    )
    return {(row["category"], row["word"]): tuple(row)[2:] for row in found.collect()}


def expected(rows, searches):
    """The same by plain counting, with the probability from the error function."""
    ids, words = {}, {}
    for category, id, title, outlier in rows:
        if id is not None and title is not None:
            ids[category, id] = ids.get((category, id), False) or outlier
            words.setdefault((category, id), set()).update(re.findall(r"[^\W_]+", title.lower()))
    needed = {(c, word) for c, terms in searches for word in re.findall(r"[^\W_]+", terms.lower())}
    pairs = {(key[0], word) for key, own in words.items() for word in own} - needed
    found = {}
    for category, word in pairs:
        counts = {(has, out): 0 for has in (True, False) for out in (True, False)}
        for key, out in ids.items():
            if key[0] == category:
                counts[word in words[key], out] += 1
        total, score = sum(counts.values()), 0.0
        for (has, out), o in counts.items():
            e = sum(n for (h, _), n in counts.items() if h == has) * sum(n for (_, t), n in counts.items() if t == out)
            score += 2 * o * math.log(o * total / e) if o else 0
        tests = sum(c == category for c, _ in pairs)
        more = counts[True, True] * (counts[True, False] + counts[False, False]) > counts[True, False] * (
            counts[True, True] + counts[False, True]
        )
        likely = math.erfc(math.sqrt(max(score, 0) / 2)) * tests < 0.05
        found[category, word] = (counts[True, True], counts[True, False], score, more and likely)
    return found


def listings(draw, count):
    """Made-up listings, in which cases and chargers have outlying prices."""
    rows = []
    for k in range(count):
        extra = draw.choice(["Case", "charger", "", "", "", "", "", ""])
        title = " ".join(["Phone", extra, *draw.sample("red blue 64GB 128GB dual sim año".split(), 3)])
        outlier = draw.random() < (0.7 if extra else 0.05)
        rows += [(["a", "B"][k % 5 == 0], f"id{k}", title, outlier)] * draw.choice([1, 1, 2])
    return [*rows, ("a", None, "no id", True), ("a", "untitled", None, True), ("c", "x", "only, one; one", False)]


def test_planted_words_are_found(spark):
    rows, searches = listings(random.Random(2), 600), [("a", "PHONE dual"), ("B", "tablet")]
    found, plain = suggest(spark, rows, searches), expected(rows, searches)
    assert found.keys() == plain.keys()
    for key, (trimmed, kept, score, suggested) in plain.items():
        assert found[key][:2] == (trimmed, kept) and found[key][3] == suggested
        assert abs(found[key][2] - score) < 1e-6
    assert {word for (category, word), row in found.items() if category == "a" and row[3]} == {"case", "charger"}


def test_shuffled_labels_suggest_nothing(spark):
    draw = random.Random(8)
    rows = listings(draw, 600)
    ids = sorted({row[1] for row in rows if row[1]})
    trimmed = set(draw.sample(ids, len(ids) // 5))
    rows = [(c, id, title, id in trimmed) for c, id, title, _ in rows if id]
    assert not any(row[3] for row in suggest(spark, rows, [("a", "phone")]).values())


def test_no_listings(spark):
    assert suggest(spark, [], []) == {}
