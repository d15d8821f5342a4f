"""Cleaning rules on hand-made listings, including the null and boundary cases."""

import pytest

from marktrail.operators import cleaning, stats
from tests.builders import DAY, listing, snapshots

# One search with keywords "set" and "par " (trailing space) and threshold 8000.
CASE_A = [
    listing("a01", "Cadena 8v", "new", 10000.0, 12.5, False),
    listing("a02", "Cadena 8v", "used", 9000.0, 12.5, False),
    listing("a03", "Cadena 8v", None, 9000.0, 12.5, False),
    listing("a04", "CASSETTE y cadena", "new", 9500.0, 12.5, False),
    listing("a05", "PAR de cadenas", "new", 19000.0, 12.5, False),
    listing("a06", "Cadena sin par", "new", 10100.0, 12.5, False),
    listing("a07", "Cadena 8v", "new", 7999.0, 12.5, True),
    listing("a08", "Cadena 8v", "new", 8000.0, 12.5, True),
    listing("a09", "Cadena 8v", "new", 7999.0, 12.5, None),
    listing("a10", "Cadena 8v", "new", 11000.0, 0.0, False),
    listing("a11", "Cadena 8v", "new", 9900.0, None, False),
    listing("a12", "Cadena 8v", "new", 50000.0, 12.5, False),
]


@pytest.fixture(scope="module")
def case_a(spark):
    return snapshots(spark, [(DAY, 1, ["set", "par "], "bike", "chain", CASE_A)])


def test_each_filter_drops_only_known_matches(case_a):
    kept = sorted(r["id"] for r in cleaning.clean_snapshots(case_a, 8000).collect())
    assert kept == ["a01", "a06", "a08", "a09", "a11"]


def test_trim_band_and_daily_stats(spark, case_a):
    from marktrail.operators.snapshots import distinct_snapshots, explode_listings

    kept = cleaning.row_filters(explode_listings(distinct_snapshots(case_a)))
    band = cleaning.price_band(kept).first()
    assert band["median"] == 9950.0
    assert band["stddev"] == pytest.approx(16685.54, abs=0.01)
    s = stats.daily_price_stats(cleaning.clean_snapshots(case_a)).first()
    assert (s["count"], s["median"], s["min"]) == (5, 9900.0, 7999.0)
    assert s["mean"] == pytest.approx(9199.8)


def test_keywords_are_unanchored_case_sensitive_regexes(spark):
    titles = [
        ("k1", "old bolt"), ("k2", "cold steel"), ("k3", "hot dog"), ("k4", "a hot one"),
        ("k5", "x brand#1"), ("k6", "brand#12"), ("k7", None), ("k8", "KIT pieces"),
    ]
    data = [listing(i, t, "new", 100.0, 5.0, False) for i, t in titles]
    df = snapshots(spark, [
        (DAY, 1, ["old", "^hot ", "brand#1$", "Kit"], "c", "n", data),
        (DAY, 2, [], "c", "n", data),
        (DAY, 3, None, "c", "n", data),
    ])
    from marktrail.operators.snapshots import distinct_snapshots, explode_listings

    kept = cleaning.exclude_keywords(explode_listings(distinct_snapshots(df)))
    by_search = {}
    for r in kept.collect():
        by_search.setdefault(r["search_id"], set()).add(r["id"])
    assert by_search[1] == {"k4", "k6", "k7", "k8"}
    assert by_search[2] == {i for i, _ in titles}
    assert by_search[3] == {i for i, _ in titles}


def test_back_references_are_matched_keyword_by_keyword(spark):
    data = [listing("b1", "aa", "new", 1.0, 5.0, False), listing("b2", "ab", "new", 1.0, 5.0, False)]
    df = snapshots(spark, [(DAY, 1, ["zz", r"(a)\1"], "c", "n", data)])
    from marktrail.operators.snapshots import distinct_snapshots, explode_listings

    kept = cleaning.exclude_keywords(explode_listings(distinct_snapshots(df)))
    assert [r["id"] for r in kept.collect()] == ["b2"]


@pytest.mark.parametrize(
    "prices, dropped",
    [
        ([100.0], []),
        ([100.0] * 3, []),
        ([100.0] * 3 + [500.0], []),
        ([100.0] * 4 + [500.0], [500.0]),
        ([10.0] * 6 + [20.0, 1000.0], [1000.0]),
        ([100.0, None, 100.0, 100.0, 500.0], []),
    ],
)
def test_trim_is_one_pass_and_keeps_the_bound(spark, prices, dropped):
    data = [listing(f"t{i}", "x", "new", p, 5.0, False) for i, p in enumerate(prices)]
    df = snapshots(spark, [(DAY, 7, [], "c", "n", data)])
    kept = [r["price"] for r in cleaning.clean_snapshots(df).collect()]
    expected = list(prices)
    for p in dropped:
        expected.remove(p)
    assert sorted(kept, key=lambda v: (v is None, v)) == sorted(expected, key=lambda v: (v is None, v))


def test_stored_twice_counts_once_and_copies_pool(spark):
    data = [listing("d1", "x", "new", 10.0, 5.0, False)]
    other = [listing("d2", "x", "new", 30.0, 5.0, False)]
    df = snapshots(spark, [
        (DAY, 1, [], "c", "n", data), (DAY, 1, [], "c", "n", data), (DAY, 1, ["zz"], "c", "n", other),
    ])
    rows = cleaning.cleaning_funnel(df).collect()
    assert [(r["raw"], r["after_f5"]) for r in rows] == [(2, 2)]


def test_empty_snapshot_reports_zeros(spark):
    df = snapshots(spark, [(DAY, 4, ["x"], "c", "n", [])])
    r = cleaning.cleaning_funnel(df).first()
    assert (r["raw"], r["after_f1"], r["after_f5"]) == (0, 0, 0)


def test_plan_has_no_python(spark, case_a):
    plan = cleaning.clean_snapshots(case_a)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
