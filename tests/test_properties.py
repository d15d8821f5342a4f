"""Properties of jobs whose output is not fixed row by row."""

import bisect
import re
from collections import defaultdict

from marktrail.jobs import alerts, stats
from marktrail.sources.tables import Tables


def test_approximate_median_is_a_price_near_the_middle(spark, sf001):
    prices = defaultdict(list)
    for r in Tables(spark, sf001).products_filtered().collect():
        prices[(r["search_date"], r["product_category"], r["product_name"])].append(r["price"])
    got = stats.approx_daily_price_stats(spark, sf001).collect()
    assert len(got) == len(prices)
    for r in got:
        values = sorted(prices[(r["search_date"], r["product_category"], r["product_name"])])
        n, m = len(values), r["median_approx"]
        assert m in values and r["count"] == n and r["min"] == values[0]
        lowest, highest = bisect.bisect_left(values, m) + 1, bisect.bisect_right(values, m)
        assert lowest - 1 <= n / 2 + 0.01 * n + 1 and highest >= n / 2 - 0.01 * n - 1


def test_digest_lists_every_alert_of_its_day(spark, sf001):
    history = alerts.alert_history(spark, sf001).collect()
    per_day = defaultdict(list)
    for a in history:
        per_day[a["search_date"]].append(a)
    digest = alerts.alert_digest(spark, sf001).collect()
    assert {d["search_date"] for d in digest} == set(per_day)
    for d in digest:
        day_alerts = sorted(per_day[d["search_date"]], key=lambda a: (a["rule_id"], a["product_category"], a["product_name"]))
        lines = d["body"].split("\n")
        assert d["alert_count"] == len(day_alerts) == len(lines)
        assert d["search_date"].isoformat() in d["subject"]
        for line, a in zip(lines, day_alerts):
            assert line.startswith(a["category_and_name"] + " | ")
            assert re.search(r"new -?\d+\.\d{2} ", line) and re.search(r"old -?\d+\.\d{2} ", line)
            assert re.search(r"variation (\d+\.\d{3}|Infinity) ", line)


def test_results_do_not_depend_on_partition_count(spark, sf001):
    def rows():
        return sorted(
            tuple(round(v, 9) if isinstance(v, float) else v for v in r)
            for r in stats.cleaned_daily_stats(spark, sf001).collect()
        )

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        thirteen = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == thirteen


def test_cleaning_does_not_depend_on_row_order(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from marktrail.operators import cleaning

    from tests.oracle import compare

    raw = Tables(spark, os.path.join(data_root, "odd")).listing_snapshots()
    shuffled = raw.orderBy(F.rand(11)).repartition(5)
    report = compare(cleaning.clean_snapshots(raw).collect(), cleaning.clean_snapshots(shuffled).collect())
    assert report is None, report
