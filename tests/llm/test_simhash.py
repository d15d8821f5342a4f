import random
import re

import pytest
import xxhash

from marktrail.llm.components import connected_components
from marktrail.llm.simhash import fingerprint, link_fingerprints, near_duplicates
from tests.llm.builders import documents, prose


def plain_fingerprint(text):
    """The definition, bit by bit."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    """Smallest reachable node of each node."""
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "ÀB Cd e F\x0bg h i j", prose(3, 5000)])
def test_fingerprint_follows_its_definition(text):
    assert fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_links_equal_those_of_all_pairs(spark):
    draw = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(8):
            values.add(value)
            for bit in draw.sample(range(64), draw.choice([1, 2, 3, 4, 5])):
                value ^= 1 << bit
    prints = dict(enumerate(sorted(values), 100))
    rows = [(v - (1 << 64) if v >> 63 else v, k) for k, v in prints.items()]
    edges = link_fingerprints(spark.createDataFrame(rows, "bits long, doc_id long"), 4).collect()
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert groups([(e["u"], e["v"]) for e in edges], prints) == groups(near, prints)


def test_near_copies_share_a_component(spark):
    base = prose(7, 3000)
    words = base.split()
    words[1500] = "changed"
    texts = [(30, base), (20, " ".join(words)), (10, prose(8, 3000)), (5, None), (6, ""), (7, "\t"), (8, "Tiny"), (9, "tiny"), (9, "tiny")]
    found = sorted((row["doc_id"], row["component_id"]) for row in near_duplicates(documents(spark, texts)).collect())
    assert found == [(5, 5), (6, 5), (7, 5), (8, 8), (9, 8), (9, 8), (10, 10), (20, 20), (30, 20)]
    assert near_duplicates(documents(spark, [])).collect() == []


def test_odd_distance_is_refused(spark):
    with pytest.raises(ValueError):
        link_fingerprints(spark.createDataFrame([(1, 1)], "bits long, doc_id long"), 3)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(300, k) for k in range(301, 340)]
    edges = [*chain, *star, (7, 7), (500, 9), (9, 500)]
    found = connected_components(spark.createDataFrame(edges, "u long, v long"))
    label = {row["node"]: row["component"] for row in found.collect()}
    assert label == groups(chain + star + [(500, 9)], [*range(100, 161), *range(300, 340), 500, 9])
