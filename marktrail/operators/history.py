"""A past price history for searches that didn't exist yet.

Past days can't be searched again, but their archived listings are known.  A new
search finds those of them whose title holds all its words, whichever search
brought them in.  From there on they are cleaned and summarised like the results
of any other search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktrail.functions.columns import keyword_pattern, needs_one_by_one, outside_band
from marktrail.functions.joins import broadcast_if_small
from marktrail.functions.median import exact_median
from marktrail.operators import cleaning
from marktrail.operators.matching import match_titles
from marktrail.operators.snapshots import SNAPSHOT_KEYS
from marktrail.operators.stats import daily_price_stats
from marktrail.schemas import LISTING_FIELDS
from marktrail.session import ensure_checkpoint_dir


def archived_results(snapshots: DataFrame, searches: DataFrame) -> DataFrame:
    """What each search would have found on each archived day; equal listings of a day count once.

    ``searches`` needs a unique ``search_id`` and the columns of the watchlist.
    A search without words finds nothing.
    """
    listings = snapshots.select("search_date", F.explode("data").alias("l")).select("search_date", "l.*")
    titles = listings.select(F.lit(None).cast("string").alias("id"), "title").where("title IS NOT NULL").distinct()
    found = match_titles(searches, titles).select("search_id", "title").checkpoint()
    context = searches.select(
        "search_id",
        "search_terms",
        "keywords",
        "category",
        "name",
        keyword_pattern("keywords").alias("_kw_pattern"),
        needs_one_by_one("keywords").alias("_kw_each"),
    ).checkpoint()
    return (
        listings.join(broadcast_if_small(found), "title")
        .select(*SNAPSHOT_KEYS, *LISTING_FIELDS)
        # Equal listings are found after the shuffle: before it, a task would hold all it reads in memory.
        .repartition(*SNAPSHOT_KEYS, "id", "title")
        .distinct()
        .join(broadcast_if_small(context), "search_id")
    )


def history_for_searches(
    snapshots: DataFrame,
    searches: DataFrame,
    threshold: float = cleaning.DEFAULT_SHIPPING_THRESHOLD,
    k: float = cleaning.DEFAULT_BAND_WIDTH,
) -> DataFrame:
    """Daily price statistics of new searches over the archive, for days with a known price.

    A search can find a large share of a day's listings, so the median of the
    trim is the one that needs no whole group in a task.
    """
    ensure_checkpoint_dir(snapshots.sparkSession)
    kept = cleaning.row_filters(archived_results(snapshots, searches), threshold).checkpoint()
    band = exact_median(kept, SNAPSHOT_KEYS, "price", [F.stddev_samp("price").alias("stddev")])
    trimmed = kept.join(broadcast_if_small(band), SNAPSHOT_KEYS).where(
        ~outside_band("price", "median", "stddev", k)
    )
    return daily_price_stats(cleaning.tag_products(trimmed).where("price IS NOT NULL"))
