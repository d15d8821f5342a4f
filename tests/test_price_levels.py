import datetime as dt
import math
import random
from itertools import combinations
from statistics import median

import pytest

from marktrail.operators.price_levels import best_cut, category_price_index, price_level_shifts
from tests.builders import DAY, stats


def day(n):
    return DAY + dt.timedelta(days=n)


def test_index_follows_matched_offers_only(spark):
    rows = [
        ("tv", "a", 0, 100.0), ("tv", "a", 0, 90.0), ("tv", "b", 0, 200.0), ("tv", "gone", 0, 1.0),
        # Two days later a is dearer and b cheaper; a new, costly offer changes nothing.
        ("tv", "a", 2, 180.0), ("tv", "b", 2, 100.0), ("tv", "new", 2, 9000.0), ("tv", "free", 2, 0.0),
        # No offer of the day before is left; a and b are back later but have missed a day.
        ("tv", "c", 3, 50.0), ("tv", "a", 4, 360.0), ("tv", "c", 4, 200.0),
        ("TV", "a", 2, 5.0),
    ]
    listings = spark.createDataFrame(
        [(c, i, day(d), p) for c, i, d, p in rows], "product_category string, id string, search_date date, price double"
    )
    found = {(r[0], r[1]): tuple(r)[2:] for r in category_price_index(listings).collect()}
    expected = {
        ("tv", day(0)): (0, None, 100.0),
        ("tv", day(2)): (2, 1.0, 100.0),
        ("tv", day(3)): (0, 1.0, 100.0),
        ("tv", day(4)): (1, 4.0, 400.0),
        ("TV", day(2)): (0, None, 100.0),
    }
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values)


def cost(values, starts, penalty):
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
    return sum(penalty + sum(abs(x - median(part)) for x in part) for part in parts)


def test_cut_equals_trying_all_cuts():
    draw = random.Random(5)
    for _ in range(300):
        shortest, size = draw.choice([1, 2, 3]), draw.randrange(1, 13)
        values = [draw.choice([0.0, 0.1, 0.5, 1.0]) + draw.choice([0, 0, 0.01]) for _ in range(size)]
        every = [
            (0, *inner)
            for count in range(size)
            for inner in combinations(range(1, size), count)
            if count == 0 or min(b - a for a, b in zip((0, *inner), (*inner, size))) >= shortest
        ]
        found = best_cut(values, 0.2, shortest)
        assert tuple(found) in every
        assert cost(values, found, 0.2) <= min(cost(values, starts, 0.2) for starts in every) + 1e-9


def test_long_series_follow_few_starts():
    values = [math.floor(k / 500) + 0.01 * (k % 3) for k in range(5000)]
    assert best_cut(values, 0.2, 3) == list(range(0, 5000, 500))


def test_lasting_shift_and_spike(spark):
    prices = [100.0, 101.0, 100.0, 900.0, 100.0, 150.0, 150.0, 151.0, 150.0, 0.0, math.nan, math.inf]
    rows = [(day(2 * k), "tv", "x", 5, 1.0, price, 1.0) for k, price in enumerate(prices)]
    rows += [(day(0), "tv", "y", 5, 1.0, 7.0, 1.0), (day(1), "tv", "y", 5, 1.0, 9.0, 1.0), (day(0), "tv", "z", 5, 1.0, 0.0, 1.0)]
    found = sorted(map(tuple, price_level_shifts(stats(spark, rows)).collect()))
    assert [row[:5] for row in found] == [
        ("tv", "x", day(0), day(8), 5), ("tv", "x", day(10), day(16), 4), ("tv", "y", day(0), day(1), 2),
    ]
    assert [row[5] for row in found] == pytest.approx([100.0, 150.0, math.sqrt(63.0)])
    assert [row[6] for row in found] == [None, pytest.approx(1.5), None]
