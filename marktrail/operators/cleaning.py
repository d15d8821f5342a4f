"""Discarding listings that distort the price.

Four row filters and one statistical trim, applied per search and day:

* F1 keeps condition exactly 'new';
* F2 drops titles matching one of the search's exclusion keywords;
* F3 drops free-shipping listings priced below the shipping threshold;
* F4 drops interest-free instalment offers;
* F5 drops prices more than two sample standard deviations from the median
  of what F1-F4 left, in one pass.

Only F1 drops rows with unknown values: every other filter removes a row only
when its condition is known to hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktrail.functions import columns as C
from marktrail.functions.joins import broadcast_if_small
from marktrail.session import ensure_checkpoint_dir
from marktrail.operators.snapshots import SNAPSHOT_KEYS, distinct_snapshots, explode_listings

DEFAULT_SHIPPING_THRESHOLD = 8000
DEFAULT_BAND_WIDTH = 2.0

# Columns that a cleaned listing takes over under their own names.
_TAGGED = ["id", "title", "price", "seller_id", "search_date", "search_terms"]
#: What the trim and ``tag_products`` need of a listing.
TRIMMED = [*SNAPSHOT_KEYS, "category", "name", *[c for c in _TAGGED if c not in SNAPSHOT_KEYS]]


def keep_new(listings: DataFrame) -> DataFrame:
    """only listings offered as new."""
    return listings.where(C.is_new("condition"))


def title_excluded(listings: DataFrame):
    """The keyword test, using the per-snapshot pattern when the rows carry it."""
    if "_kw_pattern" in listings.columns:
        return C.keyword_match("title", "keywords", "_kw_pattern", "_kw_each")
    return C.keyword_match("title", "keywords")


def exclude_keywords(listings: DataFrame) -> DataFrame:
    """drop listings whose lower-cased title matches a keyword of their search."""
    return listings.where(~title_excluded(listings))


def exclude_cheap_free_shipping(
    listings: DataFrame, threshold: float = DEFAULT_SHIPPING_THRESHOLD
) -> DataFrame:
    """drop free-shipping listings priced strictly below ``threshold``."""
    return listings.where(~C.cheap_free_shipping("price", "shipping_free", threshold))


def exclude_interest_free(listings: DataFrame) -> DataFrame:
    """drop listings whose instalment rate is exactly zero."""
    return listings.where(~C.interest_free("installments_rate"))


def row_filters(
    listings: DataFrame, threshold: float = DEFAULT_SHIPPING_THRESHOLD
) -> DataFrame:
    """F1 to F4 in order; Catalyst fuses them into one filter."""
    return (
        listings.transform(keep_new)
        .transform(exclude_keywords)
        .transform(exclude_cheap_free_shipping, threshold)
        .transform(exclude_interest_free)
    )


def price_band(listings: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS) -> DataFrame:
    """Per group: listing count, exact median and sample deviation of the prices.

    The median averages the two middle values of an even count; the deviation
    is null below two prices.  All three combine map-side before the shuffle.
    The median's final merge holds one group's distinct prices; a snapshot
    group's prices come from one or a few snapshot rows, which a single task
    already holds, so this adds no larger unit of work.
    """
    return listings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.median("price").cast("double").alias("median"),
        F.stddev_samp("price").alias("stddev"),
    )


def with_price_band(listings: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS) -> DataFrame:
    """Attach each group's median and deviation to its rows.

    The band (one row per group) is checkpointed to the shared checkpoint
    folder, counted, and broadcast when small enough; otherwise it is joined
    by shuffle with adaptive skew splitting.  Listings never gather by group.
    """
    return listings.join(_band(listings, keys), list(keys), "left")


def _band(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    ensure_checkpoint_dir(listings.sparkSession)
    band = price_band(listings, keys).drop("n").checkpoint(eager=True)
    return broadcast_if_small(band)


def split_outliers(
    listings: DataFrame,
    keys: Sequence[str] = SNAPSHOT_KEYS,
    k: float = DEFAULT_BAND_WIDTH,
) -> DataFrame:
    """Rows with the band attached and an ``outlier`` flag (F5)."""
    banded = with_price_band(listings, keys)
    return banded.withColumn("outlier", C.outside_band("price", "median", "stddev", k))


def trim_outliers(
    listings: DataFrame,
    keys: Sequence[str] = SNAPSHOT_KEYS,
    k: float = DEFAULT_BAND_WIDTH,
) -> DataFrame:
    """keep rows within ``k`` deviations of their group's median."""
    return (
        split_outliers(listings, keys, k)
        .where(~F.col("outlier"))
        .drop("outlier", "median", "stddev")
    )


def judged_listings(
    snapshots: DataFrame,
    columns: Sequence[str],
    threshold: float = DEFAULT_SHIPPING_THRESHOLD,
    k: float = DEFAULT_BAND_WIDTH,
) -> DataFrame:
    """``columns`` of the listings that F1 to F4 keep, with their price band and the ``outlier`` flag.

    The trim reads the listings left by F1 to F4 twice, so they are
    checkpointed: snapshots are scanned and matched against keywords once,
    however often the result is used.
    """
    ensure_checkpoint_dir(snapshots.sparkSession)
    kept = row_filters(explode_listings(distinct_snapshots(snapshots)), threshold)
    return split_outliers(kept.select(*dict.fromkeys([*SNAPSHOT_KEYS, "price", *columns])).checkpoint(), SNAPSHOT_KEYS, k)


def tag_products(listings: DataFrame) -> DataFrame:
    """Project the surviving listings onto the history's columns."""
    return listings.select(
        "id",
        "title",
        "price",
        F.col("seller_id").cast("string").alias("seller_id"),
        "search_date",
        "search_terms",
        F.col("category").alias("product_category"),
        F.col("name").alias("product_name"),
    )


def clean_snapshots(
    snapshots: DataFrame,
    threshold: float = DEFAULT_SHIPPING_THRESHOLD,
    k: float = DEFAULT_BAND_WIDTH,
) -> DataFrame:
    """Cleaned, product-tagged listings of every snapshot (F1 to F5).

    Each snapshot row uses its own keywords; differing rows of one search and
    day pool their listings for the trim.  Repeated listings stay.
    """
    judged = judged_listings(snapshots, ["category", "name", *_TAGGED], threshold, k)
    return tag_products(judged.where(~F.col("outlier")))


def cleaning_funnel(
    snapshots: DataFrame,
    threshold: float = DEFAULT_SHIPPING_THRESHOLD,
    k: float = DEFAULT_BAND_WIDTH,
) -> DataFrame:
    """Per search and day: listings left after each cleaning step.

    Searches whose snapshot holds no listing report zeros.  The price and the
    outcome of each filter are checkpointed, so snapshots are scanned once.
    """
    ensure_checkpoint_dir(snapshots.sparkSession)
    rows = explode_listings(distinct_snapshots(snapshots), outer=True)
    present = F.col("position").isNotNull()
    f1 = present & C.is_new("condition")
    f2 = f1 & ~title_excluded(rows)
    f3 = f2 & ~C.cheap_free_shipping("price", "shipping_free", threshold)
    f4 = f3 & ~C.interest_free("installments_rate")
    flagged = rows.select(
        *SNAPSHOT_KEYS,
        "price",
        present.alias("f0"),
        f1.alias("f1"),
        f2.alias("f2"),
        f3.alias("f3"),
        f4.alias("f4"),
    ).checkpoint()
    band = _band(flagged.where("f4"), SNAPSHOT_KEYS)
    return (
        flagged.join(band, SNAPSHOT_KEYS, "left")
        .withColumn("f5", F.col("f4") & ~C.outside_band("price", "median", "stddev", k))
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.count_if("f0").alias("raw"),
            *[F.count_if(f"f{i}").alias(f"after_f{i}") for i in range(1, 6)],
        )
    )


def keyword_hit_counts(snapshots: DataFrame) -> DataFrame:
    """Per search and keyword: new-condition listings the keyword would remove.

    Every distinct keyword text of a search's snapshots is reported, with 0
    hits when it matches nothing.  Rows are generated keyword-major within
    each snapshot, so consecutive rows share a pattern and it is compiled
    once per snapshot and keyword.
    """
    snaps = distinct_snapshots(snapshots)
    # Distinct keywords do not depend on repeated rows: a two-column scan.
    keywords = (
        snapshots.select("search_id", F.explode("keywords").alias("keyword"))
        .where(F.col("keyword").isNotNull())
        .distinct()
    )
    pairs = (
        snaps.select(
            "search_id",
            F.explode(F.array_distinct("keywords")).alias("keyword"),
            "data",
        )
        .where(F.col("keyword").isNotNull())
        .select("search_id", "keyword", F.explode("data").alias("l"))
        .where(C.is_new("l.condition"))
        .select(
            "search_id",
            "keyword",
            F.regexp_like(F.lower("l.title"), F.col("keyword")).alias("hit"),
        )
    )
    hits = pairs.groupBy("search_id", "keyword").agg(F.count_if("hit").alias("hits"))
    return keywords.join(hits, ["search_id", "keyword"], "left").select(
        "search_id", "keyword", F.coalesce("hits", F.lit(0)).cast("long").alias("hits")
    )
