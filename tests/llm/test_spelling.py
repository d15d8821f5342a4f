import random
import re
from collections import Counter

import numpy as np
import pytest

from marktrail.llm import spelling
from tests.llm.builders import documents


def one_edit(a, b):
    """Whether two words differ by one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def expected(texts, min_length=7, min_count=2, ratio=10):
    times = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            times[re.sub("[A-Z]", lambda found: found[0].lower(), run)] += 1
    words = {word: n for word, n in times.items() if len(word) >= min_length and n >= min_count}
    rows, forms = {}, {}
    for word, n in words.items():
        near = [other for other in words if one_edit(word, other)]
        best = min(near, key=lambda other: (-words[other], other), default=None)
        if best and words[best] >= ratio * n:
            forms[word] = best
        rows[word] = (n, len(near))
    found = []
    for word, (n, near) in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        found.append((word, form, root, n, near, words.get(form)))
    return sorted(found, key=str)


def misspelt(seed, count):
    """Made-up words, most of them right and some with letters changed once or twice."""
    draw = random.Random(seed)
    right = ["harbour", "NeighboUr", "crème-brûlées", "millionaire", "aaaaaaaa", "Überraschung", "déjàvues", "short"]
    out = []
    for _ in range(count):
        word = draw.choice(right[: 1 + draw.randrange(len(right))])
        for _ in range(draw.choice([0] * 12 + [1, 1, 2])):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "e", "é"]) + word[at + draw.randrange(2) :]
        out.append(word + draw.choice([" ", ", ", "ł", "7", " ", "\n"]))
    return "".join(out)


@pytest.mark.parametrize("symbols", [1, 8])
def test_equals_comparing_all_pairs(spark, symbols):
    texts = [misspelt(k, 300) for k in range(30)]
    # A variant of a variant.
    texts += ["chainword " * 300 + "chaimword " * 30 + "chaimwird " * 2]
    texts += [texts[0], None, "", " 12 ?", "x" * 5000 + " " + "x" * 5001, "x" * 5000 + " " + "x" * 5001]
    found = spelling.spelling_variants(documents(spark, enumerate(texts)), symbols=symbols).collect()
    assert len(found) > 80 and any(row["root"] not in (row["form"], row["word"]) for row in found)
    assert sorted(map(tuple, found), key=str) == expected(texts)


def test_generated_edits_are_all_and_only_those():
    symbols, word = 3, [1, 1, 3, 2]
    every = {(): 0}
    for length in range(1, 7):
        for row in np.ndindex(*[symbols] * length):
            every[tuple(x + 1 for x in row)] = int(spelling.codes(np.array([row], np.uint64) + np.uint64(1))[0])
    assert len(set(every.values())) == len(every)
    found = set(spelling.edits(np.array([word], np.uint64), symbols)[0].tolist())
    text = "".join(map(str, word))
    near = {code for row, code in every.items() if (other := "".join(map(str, row))) == text or one_edit(text, other)}
    assert found == near


def test_no_words(spark):
    assert spelling.spelling_variants(documents(spark, [])).collect() == []
    assert spelling.spelling_variants(documents(spark, [(1, "few short ones"), (2, None)])).collect() == []
