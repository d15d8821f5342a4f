"""Raising alerts as statistics days land in the history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktrail import schemas
from marktrail.operators import alerts as alert_ops
from marktrail.plans.alerting import store_alerts
from marktrail.plans.loading import HistoryTable, append_new_dates
from marktrail.streaming.runner import drain


def alert_batch_evaluator(rules: DataFrame, seen: HistoryTable, alerts_path: str):
    """``foreachBatch`` handler: record the batch's days, then evaluate each of them.

    Days are evaluated over the statistics seen so far, exactly as a daily
    run on that day would; the alerts of each evaluated day replace any
    earlier ones, so a replayed batch neither repeats nor loses an alert.
    Length limits of the table don't apply to rows that were already stored.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = sorted(r[0] for r in batch.select("search_date").distinct().collect())
        if not days:
            return
        append_new_dates(batch, replace(seen, limits={}))
        scores = alert_ops.score_rules(seen.read(), rules, min(days), max(days))
        raised = alert_ops.fires(scores.where(F.col("search_date").isin(days)))
        store_alerts(raised, alerts_path, days)

    return handle


def stream_alerts(
    spark: SparkSession,
    source_dir: str,
    rules: DataFrame,
    seen: HistoryTable,
    alerts_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
):
    """Evaluate alerts for every statistics day landed since the last run."""
    return drain(
        spark,
        source_dir,
        schemas.PRICE_ANALYSIS,
        checkpoint_dir,
        alert_batch_evaluator(rules, seen, alerts_path),
        max_files_per_trigger=max_files_per_trigger,
    )
