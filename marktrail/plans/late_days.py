"""Loading days again whose pages arrived after their run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktrail.operators import cleaning, conform, pages
from marktrail.operators.stats import PRODUCT_DAY, daily_price_stats, to_price_analysis
from marktrail.plans.loading import HistoryTable, replace_dates
from marktrail.session import ensure_checkpoint_dir

STATISTICS = ("count", "mean", "median", "min")
#: Means are sums in any order, so smaller relative differences don't count.
MEAN_TOLERANCE = 1e-9


def _cleaned(kept: DataFrame) -> DataFrame:
    return cleaning.tag_products(cleaning.trim_outliers(kept)).checkpoint()


def _daily(cleaned: DataFrame) -> DataFrame:
    valid, _ = conform.split_valid(conform.conform_products(cleaned))
    return daily_price_stats(valid.select(*PRODUCT_DAY, "price")).checkpoint()


def compare_statistics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Product-days whose statistics differ or exist on one side only, with both sides' values."""

    def named(stats: DataFrame, side: str) -> DataFrame:
        return stats.select(*PRODUCT_DAY, *[F.col(name).alias(f"{name}_{side}") for name in STATISTICS])

    close = F.abs(F.col("mean_before") - F.col("mean_after")) <= MEAN_TOLERANCE * F.abs(F.col("mean_after"))
    same = [F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after")) for name in ("count", "median", "min")]
    return (
        named(before, "before")
        .join(named(after, "after"), PRODUCT_DAY, "full")
        .where(~(same[0] & same[1] & same[2] & F.coalesce(close, F.lit(False))))
        .select(*PRODUCT_DAY, *[f"{name}_{side}" for name in STATISTICS for side in ("before", "after")])
    )


def reload_late_days(
    search_pages: DataFrame,
    runs: DataFrame,
    watchlist: DataFrame,
    products: HistoryTable,
    stats_table: HistoryTable,
    load_date=None,
) -> DataFrame:
    """Load again the days whose statistics change with pages that their run missed.

    A run saw the pages fetched until it finished; a day without a finished run saw
    none.  Each such day is assembled and cleaned with the pages its run saw and
    with all of them.  Where this changes a product's statistics, the day's
    listings and then its statistics are replaced as a whole.  All other days stay
    as they are, and days whose run missed nothing aren't even read again.

    Returns the changed product-days with both sides' statistics.  The comparison
    doesn't depend on what is stored, so another run stores and returns the same.
    """
    ensure_checkpoint_dir(products.spark)
    # One row per calendar day.
    finished = F.broadcast(runs.groupBy("search_date").agg(F.max("finished_at").alias("finished_at")))
    timed = search_pages.join(finished, "search_date", "left")
    seen = F.coalesce(F.col("fetched_at") <= F.col("finished_at"), F.lit(False))
    dates = sorted(row[0] for row in timed.where(~seen).select("search_date").distinct().collect())
    chosen = timed.where(F.col("search_date").isin(dates)).withColumn("seen", seen).drop("finished_at")
    # Of a page's copies the first fetched counts, so what a run saw is a part of what there is.
    kept = pages.searched_listings(chosen, watchlist, cleaning.row_filters, cleaning.TRIMMED).checkpoint()
    complete = _cleaned(kept.drop("before"))
    after = _daily(complete)
    before = _daily(_cleaned(kept.where("before").drop("before")))
    changed = compare_statistics(before, after).checkpoint()
    days = sorted(row[0] for row in changed.select("search_date").distinct().collect())
    replace_dates(complete.where(F.col("search_date").isin(days)), products, load_date, days)
    fresh = to_price_analysis(after.where(F.col("search_date").isin(days)), load_date)
    replace_dates(fresh, stats_table, load_date, days)
    return changed
