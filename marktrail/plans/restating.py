"""Bringing stored statistics and alerts back in line with repaired listings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktrail.operators import alerts
from marktrail.operators.stats import daily_price_stats, to_price_analysis
from marktrail.plans.alerting import store_alerts, write_digest
from marktrail.plans.loading import HistoryTable, replace_dates
from marktrail.session import ensure_checkpoint_dir


def restate_statistics(
    products: HistoryTable,
    stats_table: HistoryTable,
    rules: DataFrame,
    alerts_path: str,
    load_date=None,
    dates: Iterable[dt.date] | None = None,
    digest_path: str | None = None,
) -> DataFrame:
    """Recompute the statistics of ``dates`` and report the alerts that this changes.

    By default these are all dates with stored listings, and the alerts of all
    dates are stored anew.  With ``dates``, other days keep their statistics, and
    only alerts whose rule can look back to one of ``dates`` are evaluated, stored
    and reported.  ``digest_path`` names the digests to renew for the same days.
    The statistics are published last: a run that stops before changes none, and
    the next one gives the same report.
    """
    ensure_checkpoint_dir(products.spark)
    known = stats_table.date_list()
    if dates is None:
        dates = products.date_list()
        days = sorted({*dates, *known})
    else:
        dates = list(dates)
        reach = max(alerts.valid_periods(rules), default=0)
        near = {day for day in known if any(0 <= (day - date).days <= reach for date in dates)}
        days = sorted({*dates, *near})
    stored = stats_table.read()
    fresh = to_price_analysis(daily_price_stats(products.read().where(F.col("search_date").isin(dates))), load_date).checkpoint()
    restated = stored.where(~F.col("search_date").isin(dates)).unionByName(fresh)

    def raised(stats: DataFrame) -> DataFrame:
        scores = alerts.score_rules(stats, rules, min(days, default=None), max(days, default=None))
        return alerts.fires(scores.where(F.col("search_date").isin(days))).checkpoint()

    before, after = raised(stored), raised(restated)
    if digest_path:
        write_digest(alerts.alert_digest(after), digest_path, days)
    store_alerts(after, alerts_path, days)
    replace_dates(fresh, stats_table, load_date, dates)
    return alerts.compare_alerts(before, after)
