"""What each stage keeps of made-up documents, odd rows included."""

import pytest

import corpus_pipeline as pipeline
from marktrail.session import fresh_dir
from tests.llm.builders import documents, prose

ITEM = "which seven rivers cross the green paper bridge before winter"
LONG = prose(1, 400)
ROWS = [
    (1, LONG, "en"), (2, LONG, "en"), (2, LONG, "en"), (3, None, "en"), (4, "", None), (5, "12 ?!", "en"),
    (6, prose(6, 80), "en"), (7, f"{prose(7, 80)} {ITEM} {prose(8, 80)}", "en"), (None, LONG, None),
]


@pytest.fixture(scope="module")
def tables(spark):
    root = fresh_dir(spark, "t-pipeline")
    spark.createDataFrame([(1, ITEM), (2, None), (None, "")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.mark.parametrize(
    "stage, kept",
    [
        (pipeline.keep_known_languages, [None, 1, 2, 2, 6, 7]),
        (pipeline.keep_one_of_equals, [None, 1, 3, 5, 6, 7]),
        (pipeline.drop_benchmark_leaks, [None, 1, 2, 2, 3, 4, 5, 6]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stage_keeps_these_rows(spark, tables, stage, kept):
    docs = documents(spark, ROWS)
    found = stage(spark, docs, tables)
    assert found.columns == docs.columns
    assert sorted((row["doc_id"] for row in found.collect()), key=lambda k: k or 0) == kept


def test_an_empty_table_stays_empty(spark, tables):
    docs = documents(spark, [])
    for stage in (pipeline.keep_known_languages, pipeline.keep_one_of_equals, pipeline.encode_documents):
        assert stage(spark, docs, tables).collect() == []
