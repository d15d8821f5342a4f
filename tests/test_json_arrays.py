"""Files that hold one JSON array each, split at any place."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marktrail.sources.json_arrays import _changes, _cut, _State, _states, read_elements

# Made-up elements whose strings hold everything that could be taken for structure.
HARD = [
    {"a": "{", "b": ["}", "\"{", "\\", "\\\"}"], "c": {"d": {"e": "[,]"}}},
    {},
    {"long": "x{\"" * 300, "é": "\n\t ü 😀"},
    {"a": [{"b": 1}, {"b": None}], "z": "e"},
]


@pytest.fixture
def small_splits(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "397")
    yield
    spark.conf.set(name, before)


def test_elements_cross_splits_unchanged(spark, tmp_path, small_splits):
    days = {"one": HARD, "two": HARD[::-1] * 3, "none": [], "single": [{"k": "v"}]}
    for k, (name, elements) in enumerate(days.items()):
        (tmp_path / f"{name}.json").write_text(json.dumps(elements, indent=k or None, ensure_ascii=bool(k % 2)))
    pieces = spark.read.text(str(tmp_path), lineSep="{")
    assert pieces.select("_metadata.file_path", "_metadata.file_block_start").distinct().count() > len(days)
    found = read_elements(spark, str(tmp_path))
    rows = {name: {} for name in days}
    for row in found.collect():
        rows[row["file"].split("/")[-1][:-5]][row["position"]] = row["element"]
    assert rows.pop("none") == {None: None}
    days.pop("none")
    assert {name: [json.loads(part[k]) for k in range(len(part))] for name, part in rows.items()} == days


def test_elements_within_a_split_stay_in_its_task(spark, tmp_path):
    (tmp_path / "day.json").write_text(json.dumps([{"k": k} for k in range(60)]))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = read_elements(spark, str(tmp_path)).select("position", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(row["position"] for row in found) == list(range(60))
    assert len({row["task"] for row in found}) == 1


VALUES = st.recursive(
    st.none() | st.integers() | st.text('{}[]",\\ ae', max_size=6),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text('{}"\\a', max_size=3), inner, max_size=3),
    max_leaves=8,
)


@settings(max_examples=150, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.dictionaries(st.text('{}"\\a', max_size=3), VALUES, max_size=3), max_size=5), st.integers(1, 6))
def test_any_array_and_split(elements, size):
    import pyarrow as pa

    pieces = json.dumps(elements).split("{")
    splits = [pieces[at : at + size] for at in range(0, len(pieces), size)]
    batches = [
        pa.record_batch([["f"] * len(part), [start] * len(part), part], names=["file", "start", "value"])
        for start, part in enumerate(splits)
    ]

    class Collected:
        def collect(self):
            return [row for batch in _changes(iter(batches)) for row in batch.to_pylist()]

    states = _states(Collected())
    assert states["f", 0] == _State()
    joined = {}
    for start, part in enumerate(splits):
        braces = [("{" if start or k else "", text) for k, text in enumerate(part)]
        for element, text in _cut(iter(braces), states["f", start]):
            joined[element] = joined.get(element, "") + text
    assert joined.pop(-1) == f"[{','.join('e' * len(elements))}]"
    assert [json.loads(joined[k]) for k in range(len(joined))] == elements


@pytest.mark.parametrize("text", [" ", '{"a": 1}', '[{"a": 1}', '[{"a": 1} {"a": 2}]', "[1, 2]", '[{"a": 1}}]', '["{"]', "[{}]]"])
def test_other_files_are_errors(spark, tmp_path, text):
    (tmp_path / "day.json").write_text(text)
    with pytest.raises(Exception, match="not a JSON array of objects"):
        read_elements(spark, str(tmp_path)).collect()
