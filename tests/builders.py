"""Small tables built inside the tests, in the monitoring tables' layouts.

All listings, searches and statistics here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from marktrail import schemas

DAY = dt.date(2024, 1, 1)
LANDED = dt.datetime(2024, 1, 2, 6, 0, 0)


def listing(id, title, condition, price, rate, free, seller="s1"):
    return (id, title, condition, price, rate, seller, free)


def snapshots(spark, entries):
    """entries: (search_date, search_id, keywords, category, name, [listing tuples])."""
    rows = [
        (d, sid, LANDED, f"terms {sid}", kws, cat, name, data)
        for d, sid, kws, cat, name, data in entries
    ]
    return spark.createDataFrame(rows, schemas.LISTING_SNAPSHOTS)


def stats(spark, rows):
    """rows: (search_date, category, name, count, mean, median, min)."""
    return spark.createDataFrame(
        [(d, d, c, n, cnt, mean, med, mn) for d, c, n, cnt, mean, med, mn in rows],
        schemas.PRICE_ANALYSIS,
    )


def rules(spark, rows):
    """rows: (rule_id, category, name, period, type, threshold)."""
    return spark.createDataFrame(rows, schemas.ALERT_RULES)


def result(id, price=100.0):
    return (id, f"item {id}", "new", price, "ARS", (3, 10.0), ("7",), (False,), [("COLOR", "red")])


def page(search_id, offset, status, n_results, primary, fetched=LANDED, day=DAY):
    ok = status == 200
    results = [result(f"{search_id}-{offset}-{i}") for i in range(n_results)] if ok else None
    paging = (primary + 7, primary, offset, 50) if ok else None
    return (day, search_id, offset, status, fetched, "XA" if ok else None, "q" if ok else None, paging, results)


def pages(spark, rows):
    return spark.createDataFrame(rows, schemas.SEARCH_PAGES)
