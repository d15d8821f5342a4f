"""Splitting the movement behind price alerts into price changes and a changed mix of offers.

A product's statistic moves when sellers change prices, but also when cheap or
costly offers come and go.  Comparing only the offers present on both of two days
shows the first effect; what is left is the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marktrail.functions.joins import hot_keys_split
from marktrail.functions.median import exact_median
from marktrail.operators.alerts import alert_history
from marktrail.operators.stats import PRODUCT, PRODUCT_DAY, daily_price_stats
from marktrail.session import ensure_checkpoint_dir

EXPLAINED_TYPES = ("min", "mean", "median")


def _matched_changes(listings: DataFrame, days: DataFrame) -> DataFrame:
    """How min, mean and median of the offers on both days changed, per ``pair``.

    ``days`` holds the pairs of days to compare, each with a number of its own that
    stands for product and days wherever prices move.  Pairs without a common offer
    are left out.
    """

    def side(own: str, now: bool) -> DataFrame:
        rows = listings.where("id IS NOT NULL").withColumnRenamed("search_date", own).join(days, [*PRODUCT, own])
        return rows.select("pair", "id", F.lit(now).alias("now"), "price")

    offer = Window.partitionBy("pair", "id")
    with hot_keys_split(listings.sparkSession):
        matched = (
            side("search_date", True)
            .unionByName(side("base_date", False))
            # A pair's offers lie together, so that their statistics are combined before they move.
            .repartition("pair")
            .withColumn("stayed", F.min("now").over(offer) != F.max("now").over(offer))
            .where("stayed")
            .select("pair", "now", "price")
            .checkpoint()
        )
    stats = exact_median(
        matched, ["pair", "now"], "price", [F.avg("price").alias("mean"), F.min("price").alias("min")]
    )
    return stats.groupBy("pair").agg(
        *[
            (F.max(F.when(F.col("now"), F.col(name))) - F.max(F.when(~F.col("now"), F.col(name)))).alias(name)
            for name in EXPLAINED_TYPES
        ]
    )


def explain_alerts(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Every alert on a minimum, mean or median price with the two parts of its movement.

    ``listings`` are stored listings, from which statistics and alerts follow.
    For each day of an alert's baseline, ``price_part`` compares the offers present
    on that day and on the alert's, and averages the differences; a day without
    common offers counts as no difference.  ``mix_part`` is the rest of the distance
    between ``new_value`` and ``old_value``.  Both are rounded to a millionth, which
    takes off what sums in another order leave.  Repeated listings count each time.
    """
    ensure_checkpoint_dir(listings.sparkSession)
    listings = listings.select(*PRODUCT_DAY, "id", "price").checkpoint()
    stats = daily_price_stats(listings).checkpoint()
    raised = alert_history(stats, rules).where(F.col("alert_type").isin(*EXPLAINED_TYPES)).checkpoint()
    wanted = raised.select(*PRODUCT_DAY, "alert_period").distinct()
    base = stats.select(*PRODUCT, F.col("search_date").alias("base_date"))
    # Only the days around alerts are compared.
    spans = wanted.join(base, PRODUCT).where(
        F.col("base_date").between(F.date_sub("search_date", F.col("alert_period")), F.col("search_date"))
    ).checkpoint()
    days = (
        spans.select(*PRODUCT_DAY, "base_date").distinct().withColumn("pair", F.monotonically_increasing_id()).checkpoint()
    )
    changes = days.join(_matched_changes(listings, days), "pair").drop("pair")
    parts = (
        spans.join(changes, [*PRODUCT_DAY, "base_date"], "left")
        .groupBy(*PRODUCT_DAY, "alert_period")
        .agg(*[F.avg(F.coalesce(name, F.lit(0.0))).alias(f"_{name}") for name in EXPLAINED_TYPES])
    )
    price_part = F.coalesce(*[F.when(F.col("alert_type") == name, F.col(f"_{name}")) for name in EXPLAINED_TYPES])
    return (
        raised.join(parts, [*PRODUCT_DAY, "alert_period"])
        .withColumn("price_part", price_part)
        .select(
            "search_date",
            "rule_id",
            *PRODUCT,
            "alert_type",
            "alert_period",
            "new_value",
            "old_value",
            F.round("price_part", 6).alias("price_part"),
            F.round(F.col("new_value") - F.col("old_value") - F.col("price_part"), 6).alias("mix_part"),
        )
    )
