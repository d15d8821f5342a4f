"""Keeping daily price statistics current as stored listings land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marktrail import schemas
from marktrail.operators.stats import daily_price_stats
from marktrail.plans.loading import HistoryTable, append_new_dates
from marktrail.streaming.runner import drain


def stats_batch_writer(sink: HistoryTable):
    """``foreachBatch`` handler: summarise the batch's dates and store each date once.

    The listing files of one search date land together, so a batch holds
    whole dates.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_dates(daily_price_stats(batch), sink)

    return handle


def stream_daily_stats(
    spark: SparkSession,
    source_dir: str,
    sink: HistoryTable,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
):
    """Summarise every listing file landed since the last run."""
    return drain(
        spark,
        source_dir,
        schemas.PRODUCTS_FILTERED,
        checkpoint_dir,
        stats_batch_writer(sink),
        max_files_per_trigger=max_files_per_trigger,
    )
