"""Archived daily snapshots: one row per search and day with its listings nested."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktrail.functions.columns import keyword_pattern, needs_one_by_one
from marktrail.functions.joins import split_repeated
from marktrail.schemas import LISTING_FIELDS

SNAPSHOT_KEYS = ["search_date", "search_id"]
CONTEXT = ["search_terms", "keywords", "category", "name"]


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """Drop snapshot rows stored twice, keeping differing rows of one search and day.

    Searches and days stored more than once are found from these two columns
    alone.  Only their rows are shuffled whole, after copies were combined
    map-side; all others stay in the task that reads them.
    """
    once, repeated = split_repeated(snapshots, SNAPSHOT_KEYS)
    return once.unionByName(repeated.dropDuplicates())


def explode_listings(snapshots: DataFrame, outer: bool = False) -> DataFrame:
    """One row per listing with its position in the snapshot's data array.

    The snapshot's search context (terms, keywords, category, name) rides
    along, with the keyword pattern built once per snapshot row
    (``_kw_pattern``, ``_kw_each``) rather than once per listing.  With
    ``outer`` a snapshot without listings keeps one row whose position is
    null, so per-search counts can report zero.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    snapshots = snapshots.withColumns(
        {"_kw_pattern": keyword_pattern("keywords"), "_kw_each": needs_one_by_one("keywords")}
    )
    cols = [c for c in snapshots.columns if c != "data"]
    return snapshots.select(*cols, explode("data").alias("position", "_l")).select(
        *cols,
        F.col("position").cast("int").alias("position"),
        *[F.col(f"_l.{name}").alias(name) for name in LISTING_FIELDS],
    )


def snapshot_listings(snapshots: DataFrame) -> DataFrame:
    """Unnest each distinct snapshot row into one row per raw listing."""
    listings = explode_listings(distinct_snapshots(snapshots))
    return listings.select(
        *SNAPSHOT_KEYS,
        "position",
        *LISTING_FIELDS,
        "search_terms",
        "category",
        "name",
    )
