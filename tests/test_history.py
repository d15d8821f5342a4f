"""The price history of searches that were added after the days it covers."""

import datetime as dt
import re

from marktrail import schemas
from marktrail.operators.history import archived_results, history_for_searches
from tests.builders import DAY, listing, snapshots


def search(spark, rows):
    return spark.createDataFrame([(i, terms, kws, "c", f"n{i}", None) for i, terms, kws in rows], schemas.WATCHLIST)


def test_finds_listings_of_other_searches_by_their_words(spark):
    later = DAY + dt.timedelta(days=1)
    lamp = listing("1", "Desk LAMP, red", "new", 10.0, 5.0, False)
    snaps = snapshots(spark, [
        (DAY, 1, [], "a", "x", [lamp, lamp, listing("2", "red desk and lamp", "new", 30.0, 5.0, False)]),
        (DAY, 2, ["red"], "b", "y", [lamp, listing("3", "lamp for a desk, set", "new", 50.0, 5.0, False),
                                     listing("4", "desk lamp", "used", 70.0, 5.0, False),
                                     listing("5", "desk lamps", "new", 90.0, 5.0, False)]),
        (later, 1, None, "a", "x", [listing("6", "lamp desk", "new", None, 5.0, False), listing("7", None, "new", 1.0, 5.0, False)]),
    ])
    found = history_for_searches(snaps, search(spark, [(1, " Lamp desk lamp", ["set"]), (2, " - ", []), (3, "sofa", None)]))
    assert [tuple(row) for row in found.collect()] == [(DAY, "c", "n1", 2, 20.0, 20.0, 10.0)]


def test_an_empty_archive_gives_no_history(spark):
    assert history_for_searches(snapshots(spark, []), search(spark, [(1, "lamp", [])])).count() == 0


def test_listings_are_compared_in_whole_rows_only_after_their_shuffle(spark):
    snaps = snapshots(spark, [(DAY, 1, [], "a", "x", [listing("1", "lamp", "new", 10.0, 5.0, False)])])
    found = archived_results(snaps, search(spark, [(1, "lamp", [])]))
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    (shuffle,) = [k for k, line in enumerate(plan) if re.search(r"Exchange hashpartitioning\(search_date#", line)]
    assert any("HashAggregate" in line for line in plan[:shuffle])
    assert not any("HashAggregate" in line for line in plan[shuffle:])
