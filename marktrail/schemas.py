"""Explicit schemas of every table the jobs read or write.

Readers never infer a schema: a missing file, an empty folder or a JSON file
with a missing field must still give the same columns and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

PAGE_SIZE = 50

WATCHLIST = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("search_terms", T.StringType()),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("category", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

ATTRIBUTE = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("value_name", T.StringType())]
)

RESULT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("currency_id", T.StringType()),
        T.StructField(
            "installments",
            T.StructType(
                [
                    T.StructField("quantity", T.IntegerType()),
                    T.StructField("rate", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("seller", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField(
            "shipping", T.StructType([T.StructField("free_shipping", T.BooleanType())])
        ),
        T.StructField("attributes", T.ArrayType(ATTRIBUTE)),
    ]
)

PAGING = T.StructType(
    [
        T.StructField("total", T.IntegerType()),
        T.StructField("primary_results", T.IntegerType()),
        T.StructField("offset", T.IntegerType()),
        T.StructField("limit", T.IntegerType()),
    ]
)

SEARCH_PAGES = T.StructType(
    [
        T.StructField("search_date", T.DateType()),
        T.StructField("search_id", T.LongType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("paging", PAGING),
        T.StructField("results", T.ArrayType(RESULT)),
    ]
)

# One raw listing: the seven fields the cleaning reads.
LISTING = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("installments_rate", T.DoubleType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("shipping_free", T.BooleanType()),
    ]
)
LISTING_FIELDS = [f.name for f in LISTING.fields]

LISTING_SNAPSHOTS = T.StructType(
    [
        T.StructField("search_date", T.DateType()),
        T.StructField("search_id", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("search_terms", T.StringType()),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("category", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("data", T.ArrayType(LISTING)),
    ]
)

# A snapshot entry as the daily extraction writes it (no landing time yet).
SNAPSHOT_ENTRY = T.StructType(
    [f for f in LISTING_SNAPSHOTS.fields if f.name != "landed_at"]
)

# An entry of a daily archive file, which has a place in its array instead of an id.
ARCHIVED_ENTRY = T.StructType(
    [T.StructField("search_date", T.DateType()), T.StructField("position", T.IntegerType())]
    + [f for f in SNAPSHOT_ENTRY.fields if f.name not in ("search_date", "search_id")]
)

CLEANED_LISTING = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("search_date", T.DateType()),
        T.StructField("search_terms", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
    ]
)

PRODUCTS_FILTERED = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("search_date", T.DateType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("search_terms", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
    ]
)

PRICE_ANALYSIS = T.StructType(
    [
        T.StructField("search_date", T.DateType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
    ]
)

DAILY_STATS = T.StructType(
    [
        T.StructField("search_date", T.DateType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
    ]
)

ALERT_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)

ALERTS = T.StructType(
    [
        T.StructField("search_date", T.DateType()),
        T.StructField("rule_id", T.LongType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("alert_period", T.IntegerType()),
        T.StructField("alert_threshold", T.DoubleType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_and_name", T.StringType()),
        T.StructField("new_value", T.DoubleType()),
        T.StructField("old_value", T.DoubleType()),
        T.StructField("variation", T.DoubleType()),
    ]
)

ALERT_COLUMNS = [f.name for f in ALERTS.fields]

# Column limits of the warehouse history tables, in characters.
PRODUCTS_FILTERED_LIMITS = {
    "id": 50,
    "title": 256,
    "seller_id": 50,
    "search_terms": 256,
    "product_category": 50,
    "product_name": 100,
}
PRICE_ANALYSIS_LIMITS = {"product_category": 50, "product_name": 100}

# One finished run of a day's searches.
SEARCH_RUNS = T.StructType(
    [T.StructField("search_date", T.DateType()), T.StructField("finished_at", T.TimestampNTZType())]
)

TABLE_SCHEMAS = {
    "search_runs": SEARCH_RUNS,
    "watchlist": WATCHLIST,
    "search_pages": SEARCH_PAGES,
    "listing_snapshots": LISTING_SNAPSHOTS,
    "products_filtered": PRODUCTS_FILTERED,
    "price_analysis": PRICE_ANALYSIS,
    "alert_rules": ALERT_RULES,
}
