"""The daily run and the backfill, as compositions of the DataFrame jobs.

Daily run for search date D:

1. assemble D's landed pages into raw snapshot entries and save them;
2. clean them and append the listings, unless D is already stored;
3. summarise D from the stored listings and append, unless already stored;
4. evaluate the alert rules on D, store the alerts (also when none) and the
   digest row when there are alerts.

Backfill replays archived snapshots over their whole date range the same
way; every step is keyed by date, so the result equals running the dates one
by one, and a rerun after a failure only does the dates still missing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktrail.operators import alerts as alert_ops
from marktrail.operators import cleaning, pages
from marktrail.plans.alerting import evaluated_days, read_alerts, store_alerts, write_digest
from marktrail.plans.loading import HistoryTable, load_price_analysis, load_snapshots
from marktrail.sources import files


@dataclass
class Outputs:
    """Where a run writes besides the two history tables."""

    snapshots: str
    alerts: str
    digest: str


def run_daily(
    search_pages: DataFrame,
    watchlist: DataFrame,
    rules: DataFrame,
    products: HistoryTable,
    stats_table: HistoryTable,
    outputs: Outputs,
    day: dt.date,
    load_date=None,
    shipping_threshold: float = cleaning.DEFAULT_SHIPPING_THRESHOLD,
) -> DataFrame:
    """Run search date ``day`` end to end and return its alerts (as stored)."""
    spark = search_pages.sparkSession
    day_pages = search_pages.where(F.col("search_date") == F.lit(day))
    snapshot = pages.pages_to_snapshot(day_pages, watchlist, [day])
    files.write_snapshot(snapshot, outputs.snapshots)
    saved = files.read_snapshot(spark, outputs.snapshots).where(F.col("search_date") == F.lit(day))
    load_snapshots(saved, products, load_date, shipping_threshold)
    load_price_analysis(products, stats_table, load_date, only_dates=[day])
    raised = alert_ops.evaluate_alerts(stats_table.read(), rules, day)
    store_alerts(raised, outputs.alerts, [day])
    stored = read_alerts(spark, outputs.alerts).where(F.col("search_date") == F.lit(day))
    write_digest(alert_ops.alert_digest(stored), outputs.digest, [day])
    return stored


def backfill(
    snapshots: DataFrame,
    rules: DataFrame,
    products: HistoryTable,
    stats_table: HistoryTable,
    outputs: Outputs,
    load_date=None,
    shipping_threshold: float = cleaning.DEFAULT_SHIPPING_THRESHOLD,
) -> DataFrame:
    """Replay archived snapshots; return the alerts of the newly summarised dates.

    Listing dates already stored are skipped before anything is cleaned,
    statistics are added for every stored listing date without them, and alerts
    are evaluated (with windows over the updated statistics) for every date
    whose statistics were loaded and whose alerts aren't stored yet.  So a run
    that stopped halfway is finished by the next.
    """
    spark = snapshots.sparkSession
    load_snapshots(snapshots, products, load_date, shipping_threshold)
    load_price_analysis(products, stats_table, load_date)
    evaluated = {row["search_date"] for row in evaluated_days(spark, outputs.alerts).collect()}
    new_days = sorted(set(stats_table.published()) - evaluated)
    if not new_days:
        return read_alerts(spark, outputs.alerts).where(F.lit(False))
    history = alert_ops.score_rules(stats_table.read(), rules, min(new_days), max(new_days))
    raised = alert_ops.fires(history.where(F.col("search_date").isin(new_days))).checkpoint()
    # The digest comes first: once a day's alerts are stored, no later run returns to it.
    write_digest(alert_ops.alert_digest(raised), outputs.digest, new_days)
    store_alerts(raised, outputs.alerts, new_days)
    return read_alerts(spark, outputs.alerts).where(F.col("search_date").isin(new_days))
