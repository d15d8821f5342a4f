"""Daily price statistics and the views built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marktrail.functions.columns import METRICS
from marktrail.functions.median import exact_median

PRODUCT = ["product_category", "product_name"]
PRODUCT_DAY = ["search_date", "product_category", "product_name"]
# Look-back periods of the shipped alert rules, in days.
SHIPPED_PERIODS = (1, 3, 7)


def daily_price_stats(listings: DataFrame) -> DataFrame:
    """Count, mean, exact median and minimum price per product and day.

    Count includes repeated rows.  The median is exact and computed without
    gathering a product-day into one task (see ``exact_median``), since one
    product can hold a large share of all listings.
    """
    return exact_median(
        listings,
        PRODUCT_DAY,
        "price",
        extra_aggs=[
            F.count(F.lit(1)).alias("count"),
            F.avg("price").alias("mean"),
            F.min("price").alias("min"),
        ],
    ).select(*PRODUCT_DAY, "count", "mean", "median", "min")


def approx_daily_price_stats(listings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """As ``daily_price_stats`` with a one-pass approximate median.

    The median is one of the group's prices whose rank is within
    ``n / accuracy`` of the middle; the sketch merges map-side.
    """
    return listings.groupBy(*PRODUCT_DAY).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("price").alias("mean"),
        F.min("price").alias("min"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_approx"),
    )


def to_price_analysis(stats: DataFrame, load_date) -> DataFrame:
    """Statistics in the history table's layout, count as a 32-bit integer."""
    return stats.select(
        "search_date",
        F.lit(load_date).cast("date").alias("load_date"),
        *PRODUCT,
        F.col("count").cast("int").alias("count"),
        "mean",
        "median",
        "min",
    )


def metric_series(stats: DataFrame) -> DataFrame:
    """One row per product, day and metric, the value as a double."""
    stacked = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in METRICS)
    return stats.selectExpr(
        *PRODUCT_DAY, f"stack({len(METRICS)}, {stacked}) AS (metric, value)"
    )


def trailing_averages(
    stats: DataFrame,
    periods: Sequence[int] = SHIPPED_PERIODS,
    include_today: bool = True,
    integer_average: bool = False,
) -> DataFrame:
    """Per product, day and period: the day's statistics and their trailing averages.

    A period ``p`` averages the product's rows dated ``d - p`` to ``d``
    (``d - 1`` without ``include_today``); missing days are skipped, not
    zero.  Frames are ranges over the day number, so gaps are handled.  A
    product's history is one row per day, so the window groups stay small.
    With ``integer_average`` the average of the integer count is truncated
    (sum div rows), as SQL dialects that keep an integer type do.
    """
    order = F.unix_date("search_date")
    base = Window.partitionBy(*PRODUCT).orderBy(order)
    end = 0 if include_today else -1
    window_cols = {}
    per_period = []
    for p in sorted(set(int(x) for x in periods)):
        w = base.rangeBetween(-p, end)
        window_cols[f"_days_{p}"] = F.count(F.lit(1)).over(w).cast("int")
        for m in METRICS:
            window_cols[f"_{m}_{p}"] = F.avg(F.col(m).cast("double")).over(w)
        if integer_average:
            rows = F.count(F.lit(1)).over(w)
            window_cols[f"_count_{p}"] = F.floor(
                F.sum(F.col("count").cast("long")).over(w) / rows
            ).cast("double")
        per_period.append(
            F.struct(
                F.lit(p).alias("period"),
                F.col(f"_days_{p}").alias("days_used"),
                *[F.col(f"_{m}_{p}").alias(f"{m}_avg") for m in METRICS],
            )
        )
    if not per_period:
        raise ValueError("at least one period is needed")
    return (
        stats.select(*PRODUCT_DAY, *METRICS)
        .withColumns(window_cols)
        .select(*PRODUCT_DAY, *METRICS, F.explode(F.array(*per_period)).alias("t"))
        .select(*PRODUCT_DAY, *METRICS, "t.*")
    )


def product_trailing_averages(
    stats: DataFrame, periods: Sequence[int] = SHIPPED_PERIODS
) -> DataFrame:
    """Trailing averages of every statistic over the given periods, for charts."""
    return trailing_averages(stats, periods).select(
        *PRODUCT_DAY,
        "period",
        "days_used",
        *[f"{m}_avg" for m in ("count", "mean", "median", "min")],
    )


def product_history_gaps(stats: DataFrame) -> DataFrame:
    """Per product: first and last day with statistics and the days missing between."""
    return (
        stats.groupBy(*PRODUCT)
        .agg(
            F.min("search_date").alias("first_date"),
            F.max("search_date").alias("last_date"),
            F.count_distinct("search_date").alias("days_present"),
        )
        .withColumn(
            "days_missing",
            (F.date_diff("last_date", "first_date") + 1 - F.col("days_present")).cast("long"),
        )
    )


def _close(a, b, rel: float):
    return F.coalesce(
        (a == b) | (F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))),
        F.lit(False),
    )


def reconcile(stored: DataFrame, recomputed: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Product-days whose stored and recomputed statistics disagree or exist on one side."""
    s = stored.select(
        *PRODUCT_DAY,
        F.lit(True).alias("_s"),
        F.col("count").cast("long").alias("stored_count"),
        *[F.col(m).alias(f"s_{m}") for m in ("mean", "median", "min")],
    )
    r = recomputed.select(
        *PRODUCT_DAY,
        F.lit(True).alias("_r"),
        F.col("count").cast("long").alias("recomputed_count"),
        *[F.col(m).alias(f"r_{m}") for m in ("mean", "median", "min")],
    )
    same = (F.col("stored_count") == F.col("recomputed_count"))
    for m in ("mean", "median", "min"):
        same = same & _close(F.col(f"s_{m}"), F.col(f"r_{m}"), rel)
    status = (
        F.when(F.col("_r").isNull(), F.lit("only_stored"))
        .when(F.col("_s").isNull(), F.lit("only_recomputed"))
        .when(same, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return (
        s.join(r, PRODUCT_DAY, "full_outer")
        .withColumn("status", status)
        .where(F.col("status") != "match")
        .select(*PRODUCT_DAY, "status", "stored_count", "recomputed_count")
    )


def seller_listing_share(listings: DataFrame) -> DataFrame:
    """Per product and day: listings, distinct sellers and the top seller's share.

    Rows are first counted per seller (combined map-side), so a dominant
    seller costs one row per product-day, not all of its listings.
    """
    per_seller = listings.groupBy(*PRODUCT_DAY, "seller_id").agg(F.count(F.lit(1)).alias("n"))
    return per_seller.groupBy(*PRODUCT_DAY).agg(
        F.sum("n").cast("long").alias("listings"),
        F.count("seller_id").cast("long").alias("sellers"),
        (F.max("n") / F.sum("n")).cast("double").alias("top_share"),
    )


def loaded_dates(table: DataFrame, table_name: str | None = None) -> DataFrame:
    """Distinct search dates of a history table with their row counts."""
    out = table.groupBy("search_date").agg(F.count(F.lit(1)).alias("rows"))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "search_date", "rows")
    return out


def cheapest_listings(listings: DataFrame) -> DataFrame:
    """Per product and day, every stored listing offered at the day's lowest price.

    The minimum is an aggregate combined map-side and joined back on the
    product-day, so a product holding a large share of the listings is not
    gathered into one window task; adaptive execution splits a skewed side
    of the join.  Repeated rows of one listing count once.
    """
    lowest = listings.groupBy(*PRODUCT_DAY).agg(F.min("price").alias("price"))
    return (
        listings.join(lowest, [*PRODUCT_DAY, "price"], "left_semi")
        .select(*PRODUCT_DAY, "price", "id", "title", "seller_id")
        .distinct()
    )


def listing_price_moves(listings: DataFrame) -> DataFrame:
    """Each stored listing's price per day against its previous day seen.

    A listing keeps its id across days while its price drifts.  Per product,
    listing and day the lowest stored price counts (a listing can appear
    twice in a day); ``previous_date`` and ``previous_price`` are those of
    the listing's latest earlier day, and ``change`` is the relative move
    (null on the first day, or when the previous price is 0).  The window
    groups one listing's days, which the calendar bounds.
    """
    daily_price = listings.groupBy(*PRODUCT, "id", "search_date").agg(F.min("price").alias("price"))
    w = Window.partitionBy(*PRODUCT, "id").orderBy("search_date")
    return (
        daily_price.withColumn("previous_date", F.lag("search_date").over(w))
        .withColumn("previous_price", F.lag("price").over(w))
        .withColumn(
            "change",
            F.when(
                F.col("previous_price") != 0,
                (F.col("price") - F.col("previous_price")) / F.col("previous_price"),
            ),
        )
        .select(*PRODUCT_DAY, "id", "price", "previous_date", "previous_price", "change")
    )
