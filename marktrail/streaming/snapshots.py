"""Loading archived snapshots into the listing history as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktrail import schemas
from marktrail.operators import cleaning
from marktrail.plans.loading import HistoryTable, append_new_dates
from marktrail.streaming.runner import drain


def first_landing(snapshots: DataFrame) -> DataFrame:
    """Per search date, only the snapshot rows of the earliest landing day.

    A search date is loaded from the first day its snapshots land; rows for
    it landing on later days are ignored, even if they add a search.  This
    makes one batch holding several landing days equal to those days
    processed one by one.
    """
    day = F.to_date("landed_at")
    # One row per search date: a calendar-bounded table, safe to broadcast.
    first = snapshots.groupBy("search_date").agg(F.min(day).alias("_first"))
    return (
        snapshots.join(F.broadcast(first), "search_date")
        .where(day == F.col("_first"))
        .drop("_first")
    )


def snapshot_batch_loader(
    products: HistoryTable,
    load_date=None,
    shipping_threshold: float = cleaning.DEFAULT_SHIPPING_THRESHOLD,
):
    """``foreachBatch`` handler: clean a batch and append its new search dates."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A date counts as loaded even if cleaning leaves none of its rows.
        days = [row[0] for row in batch.select("search_date").distinct().collect()]
        cleaned = cleaning.clean_snapshots(first_landing(batch), shipping_threshold)
        append_new_dates(cleaned, products, load_date, days)

    return handle


def ingest_snapshots(
    spark: SparkSession,
    source_dir: str,
    products: HistoryTable,
    checkpoint_dir: str,
    load_date=None,
    max_files_per_trigger: int | None = None,
    source_format: str = "parquet",
    shipping_threshold: float = cleaning.DEFAULT_SHIPPING_THRESHOLD,
):
    """Clean and load every snapshot file landed since the last run."""
    return drain(
        spark,
        source_dir,
        schemas.LISTING_SNAPSHOTS,
        checkpoint_dir,
        snapshot_batch_loader(products, load_date, shipping_threshold),
        source_format=source_format,
        max_files_per_trigger=max_files_per_trigger,
    )
