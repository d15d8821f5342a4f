"""Alert scoring on hand-made statistics: inclusion of today, gaps, zeros, scopes."""

import datetime as dt
import math

import pytest

from marktrail.operators import alerts
from tests.builders import rules, stats

JAN = {d: dt.date(2024, 1, d) for d in (5, 7, 8)}
# Minimum price per product and day, all made up.
SERIES = {
    "p1": {7: 100.0, 8: 110.0},
    "p2": {7: 110.0, 8: 100.0},
    "p3": {7: 100.0, 8: 80.0},
    "p4": {8: 100.0},
    "p5": {7: 100.0},
    "p6": {7: 100.0, 8: 0.0},
    "p7": {7: 0.0, 8: 0.0},
    "p8": {5: 100.0, 8: 50.0},
}


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        (JAN[d], "c", p, 1, v, v, v) for p, days in SERIES.items() for d, v in days.items()
    ]
    return stats(spark, rows)


@pytest.fixture(scope="module")
def rule_set(spark):
    return rules(spark, [(0, "all", "all", 1, "min", 0.05), (1, "c", "p8", 3, "min", 0.05)])


def test_fires_strictly_above_threshold_with_today_in_baseline(history, rule_set):
    got = {
        (r["rule_id"], r["product_name"]): r["variation"]
        for r in alerts.evaluate_alerts(history, rule_set, JAN[8]).collect()
    }
    assert set(got) == {(0, "p3"), (0, "p6"), (1, "p8")}
    assert got[(0, "p3")] == pytest.approx(0.125)
    assert math.isinf(got[(0, "p6")])
    assert got[(1, "p8")] == pytest.approx(0.5)


def test_scores_of_every_pair(history, rule_set):
    got = {
        (r["rule_id"], r["product_name"]): (r["old_value"], r["variation"], r["fires"])
        for r in alerts.baseline_variation(history, rule_set, JAN[8]).collect()
    }
    assert got[(0, "p1")][0] == 105.0 and got[(0, "p1")][1] == pytest.approx(0.045454545)
    assert got[(0, "p2")][1] == pytest.approx(0.05) and not got[(0, "p2")][2]
    assert got[(0, "p4")][1] == 0.0
    assert (0, "p5") not in got
    assert got[(0, "p7")][1] is None and not got[(0, "p7")][2]
    assert got[(0, "p8")][1] == 0.0


def test_prior_days_baseline(history, rule_set):
    got = {
        (r["rule_id"], r["product_name"]): r["old_value"]
        for r in alerts.evaluate_alerts(history, rule_set, JAN[8], include_today=False).collect()
    }
    assert got[(0, "p3")] == 100.0
    assert (0, "p4") not in got


def test_invalid_rules_are_rejected_and_all_is_literal(spark, history):
    rs = rules(spark, [
        (0, "all", "all", 1, "avg", 0.01), (1, "all", "all", 0, "min", 0.01),
        (2, "all", "all", 1, "min", None), (3, "All", "all", 1, "min", 0.0),
        (4, "all", "all", 1, None, 0.01), (5, "c", "p3", 1, "Min", 0.0),
    ])
    checked = {r["rule_id"]: r["violations"] for r in alerts.validate_rules(rs).collect()}
    assert checked == {
        0: ["unknown_type"], 1: ["bad_period"], 2: ["null_threshold"], 3: [],
        4: ["unknown_type"], 5: ["unknown_type"],
    }
    assert alerts.evaluate_alerts(history, rs, JAN[8]).count() == 0
    coverage = {r["rule_id"]: r["products_today"] for r in alerts.rule_scope_coverage(history, rs, JAN[8]).collect()}
    assert coverage[3] == 0 and coverage[0] == 7 and coverage[5] == 1


def test_history_equals_day_by_day(history, rule_set):
    all_days = sorted(
        (r["search_date"], r["rule_id"], r["product_name"])
        for r in alerts.alert_history(history, rule_set).collect()
    )
    by_day = sorted(
        (r["search_date"], r["rule_id"], r["product_name"])
        for d in JAN.values()
        for r in alerts.evaluate_alerts(history, rule_set, d).collect()
    )
    assert all_days == by_day


def test_digest_rounds_for_display_only(spark, history, rule_set):
    digest = alerts.alert_digest(alerts.evaluate_alerts(history, rule_set, JAN[8])).collect()
    assert len(digest) == 1 and digest[0]["alert_count"] == 3
    assert "2024-01-08" in digest[0]["subject"]
    lines = digest[0]["body"].split("\n")
    assert "new 80.00" in lines[0] and "variation 0.125" in lines[0]
    assert "variation Infinity" in lines[1]
    assert lines[2].startswith("c p8")


def test_integer_average_truncates_the_count_baseline(spark):
    rows = [(JAN[7], "c", "q", 3, 1.0, 1.0, 1.0), (JAN[8], "c", "q", 4, 1.0, 1.0, 1.0)]
    rs = rules(spark, [(0, "all", "all", 1, "count", 0.0)])
    frac = alerts.evaluate_alerts(stats(spark, rows), rs, JAN[8]).first()
    trunc = alerts.evaluate_alerts(stats(spark, rows), rs, JAN[8], integer_average=True).first()
    assert frac["old_value"] == 3.5 and trunc["old_value"] == 3.0


def test_dated_snapshot_arrays_read_with_positions(spark, tmp_path):
    from marktrail.sources.files import read_dated_snapshot_arrays

    # A made-up archived snapshot: one JSON array of search entries per day.
    (tmp_path / "2024-01-05-raw_data.json").write_text(
        '[{"search_terms": "a b", "keywords": ["x"], "category": "c", "name": "n", "data": '
        '[{"id": "1", "title": "t", "condition": "new", "price": 5, "installments_rate": null,'
        ' "seller_id": 77, "shipping_free": true}]},'
        ' {"search_terms": "d", "keywords": [], "category": "c", "name": "m", "data": []}]'
    )
    rows = read_dated_snapshot_arrays(spark, str(tmp_path)).orderBy("search_id").collect()
    assert [(r["search_date"], r["search_id"], len(r["data"])) for r in rows] == [
        (JAN[5], 0, 1), (JAN[5], 1, 0)
    ]
    assert rows[0]["data"][0]["seller_id"] == "77" and rows[0]["data"][0]["price"] == 5.0


def test_display_rounding_is_half_away_from_zero(spark):
    from pyspark.sql import functions as F

    from marktrail.functions.columns import fixed

    df = spark.createDataFrame([(0.125,), (2.675,), (-0.125,), (float("inf"),)], "v double")
    got = [r[0] for r in df.select(fixed("v", 2)).collect()]
    assert got == ["0.13", "2.68", "-0.13", "Infinity"]
    assert df.select(fixed(F.lit(0.0625), 3)).first()[0] == "0.063"


def test_thresholds_print_as_plain_decimals(spark):
    from marktrail.functions.columns import plain

    df = spark.createDataFrame([(0.05,), (0.0001,), (0.0,), (2.0,), (12.5,)], "v double")
    assert [r[0] for r in df.select(plain("v")).collect()] == ["0.05", "0.0001", "0", "2", "12.5"]
