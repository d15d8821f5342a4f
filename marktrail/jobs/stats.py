"""Jobs over the two history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktrail.jobs.cleaning import storable_listings
from marktrail.operators import cleaning, price_levels, stats
from marktrail.session import ensure_checkpoint_dir
from marktrail.sources.tables import Tables


def daily_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, exact median and minimum price per product and day."""
    return stats.daily_price_stats(Tables(spark, tables_dir).products_filtered())


def approx_daily_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics with a one-pass approximate median."""
    return stats.approx_daily_price_stats(Tables(spark, tables_dir).products_filtered())


def metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored statistics reshaped to one row per product, day and metric."""
    return stats.metric_series(Tables(spark, tables_dir).price_analysis())


def product_trailing_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing averages of every statistic over 1, 3 and 7 days."""
    return stats.product_trailing_averages(Tables(spark, tables_dir).price_analysis())


def product_history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: span of days with statistics and the days missing inside it."""
    return stats.product_history_gaps(Tables(spark, tables_dir).price_analysis())


def reconcile_price_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored statistics that disagree with a recomputation from the stored listings."""
    t = Tables(spark, tables_dir)
    return stats.reconcile(t.price_analysis(), stats.daily_price_stats(t.products_filtered()))


def seller_listing_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each product-day's listings held by its largest seller."""
    return stats.seller_listing_share(Tables(spark, tables_dir).products_filtered())


def loaded_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search dates already stored in each history table, with row counts."""
    t = Tables(spark, tables_dir)
    return stats.loaded_dates(t.products_filtered(), "products_filtered").unionByName(
        stats.loaded_dates(t.price_analysis(), "price_analysis")
    )


def load_guard_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incoming cleaned date: would it be appended or skipped as already loaded."""
    t = Tables(spark, tables_dir)
    incoming = (
        cleaning.clean_snapshots(t.listing_snapshots())
        .groupBy("search_date")
        .agg(F.count(F.lit(1)).alias("incoming_rows"))
    )
    stored = stats.loaded_dates(t.products_filtered()).withColumnRenamed("rows", "stored_rows")
    return incoming.join(stored, "search_date", "left").select(
        "search_date",
        "incoming_rows",
        F.col("stored_rows").isNotNull().alias("already_loaded"),
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
    )


def cleaned_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every archived snapshot and summarise the survivors per product and day.

    The exact median reads its input more than once, so the four columns that
    the statistics need are checkpointed.
    """
    ensure_checkpoint_dir(spark)
    cleaned = cleaning.clean_snapshots(Tables(spark, tables_dir).listing_snapshots())
    return stats.daily_price_stats(cleaned.select(*stats.PRODUCT_DAY, "price").checkpoint())


def cheapest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored listings offered at each product's lowest price of the day."""
    return stats.cheapest_listings(Tables(spark, tables_dir).products_filtered())


def listing_price_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day price moves of every stored listing."""
    return stats.listing_price_moves(Tables(spark, tables_dir).products_filtered())


def category_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price index of each category, from the archived offers seen on successive days."""
    return price_levels.category_price_index(storable_listings(spark, tables_dir))


def price_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each product's stored median price shifted for good, and by how much."""
    return price_levels.price_level_shifts(Tables(spark, tables_dir).price_analysis())
