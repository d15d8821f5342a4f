"""Plan shapes that keep the jobs scalable: no Python, pushed filters, few shuffles."""

import datetime as dt
import re

import pytest
from marktrail.operators import alerts, cleaning, snapshots
from marktrail.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filters_reach_the_scan(spark, sf001):
    t = Tables(spark, sf001)
    day = dt.date(2025, 3, 20)
    scores = alerts.score_rules(t.price_analysis(), t.alert_rules(), day, day)
    plan = plan_of(scores)
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(search_date,2025-03-20\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(search_date,", plan)


def shuffle_outputs(df) -> list[str]:
    """Output columns of every shuffle exchange in the physical plan."""
    root = df._jdf.queryExecution().executedPlan()
    if root.nodeName() == "AdaptiveSparkPlan":
        root = root.initialPlan()
    found = []

    def walk(node):
        if node.nodeName() == "Exchange":
            found.append(node.output().toString())
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(root)
    return found


@pytest.fixture
def no_broadcast(spark):
    """Plans as they are for tables too large to broadcast."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def test_snapshot_copies_combine_before_one_shuffle(spark, sf001):
    df = cleaning.row_filters(
        snapshots.explode_listings(snapshots.distinct_snapshots(Tables(spark, sf001).listing_snapshots()))
    )
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    shuffles = [line for line in final.split("\n") if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "data#" in shuffles[0]
    below = final[final.index("Exchange hashpartitioning"):]
    assert "HashAggregate(keys=[landed_at" in below


def test_snapshots_are_cleaned_once(spark, sf001):
    df = cleaning.clean_snapshots(Tables(spark, sf001).listing_snapshots())
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    assert "FileScan" not in final and "Exchange hashpartitioning" not in final


def test_scope_matching_is_an_equi_join(spark, sf001):
    t = Tables(spark, sf001)
    plan = plan_of(alerts.alert_history(t.price_analysis(), t.alert_rules()))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
