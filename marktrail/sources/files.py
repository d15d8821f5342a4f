"""File sources and sinks: configuration arrays, JSON Lines extracts, snapshots.

Every reader takes an explicit schema, so an empty folder or a record with a
missing field still gives the expected columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marktrail import schemas
from marktrail.sources.json_arrays import read_elements

WATCHLIST_ENTRY = T.StructType(
    [
        T.StructField("search_terms", T.StringType()),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("category", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

RULE_ENTRY = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)


def read_json_array(
    spark: SparkSession, path: str, entry: T.StructType, id_column: str
) -> DataFrame:
    """Read files each holding one JSON array; the array position becomes ``id_column``."""
    text = spark.read.text(path, wholetext=True)
    return text.select(
        F.posexplode(F.from_json("value", T.ArrayType(entry))).alias("_pos", "_e")
    ).select(F.col("_pos").cast("long").alias(id_column), "_e.*")


def read_watchlist_config(spark: SparkSession, path: str) -> DataFrame:
    """Saved searches from a JSON array of {search_terms, keywords, category, name}."""
    return read_json_array(spark, path, WATCHLIST_ENTRY, "search_id")


def read_rules_config(spark: SparkSession, path: str) -> DataFrame:
    """Alert rules from a JSON array of {category, name, period, type, threshold}."""
    return read_json_array(spark, path, RULE_ENTRY, "rule_id")


def write_jsonl(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists"
) -> None:
    """Write JSON Lines, keeping null fields as explicit nulls.

    By default an existing folder is an error, never silently replaced.
    """
    writer = df.write.mode(mode).option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines written by ``write_jsonl`` (partition folders included)."""
    df = spark.read.schema(schema).json(path)
    return df.select(*[f.name for f in schema.fields])


def write_snapshot(snapshot: DataFrame, path: str, fmt: str = "parquet", gather: bool = True) -> None:
    """Save raw snapshot entries, one folder per search date.

    Only the dates being written are replaced (dynamic partition overwrite),
    so a rerun of one day leaves the others alone.  Rows are rebalanced by
    date: few files per date, yet a large date is still split over tasks.
    ``gather=False`` leaves that out, for rows that lie together by date already.
    Parquet keeps the nested listings columnar; ``fmt="json"`` writes JSON
    Lines with null fields kept.
    """
    rows = snapshot.hint("rebalance", "search_date") if gather else snapshot
    writer = (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("search_date")
    )
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.format(fmt).save(path)


def read_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read snapshots written by ``write_snapshot``."""
    schema = schemas.SNAPSHOT_ENTRY
    df = spark.read.schema(schema).format(fmt).load(path)
    return df.select(*[f.name for f in schema.fields])


def read_dated_snapshot_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshot files that each hold one day as a JSON array of search entries.

    Such files are named ``YYYY-MM-DD-<anything>.json``; the search date
    comes from the file name and ``search_id`` is the entry's position in
    the array.  A file that isn't such an array is an error, not an empty day.
    """
    entry = T.StructType([f for f in schemas.SNAPSHOT_ENTRY.fields if f.name not in ("search_date", "search_id")])
    return _dated_entries(spark, path, entry).where("_pos IS NOT NULL").select(
        "search_date", F.col("_pos").alias("search_id"), "_e.*"
    )


def _dated_entries(spark: SparkSession, path: str, entry: T.StructType) -> DataFrame:
    return read_elements(spark, path).select(
        F.to_date(F.substring(F.substring_index("file", "/", -1), 1, 10), "yyyy-MM-dd").alias("search_date"),
        F.col("position").alias("_pos"),
        F.from_json("element", entry, {"mode": "FAILFAST"}).alias("_e"),
    )


def import_archive(spark: SparkSession, archive: str, path: str) -> None:
    """Store dated snapshot arrays as one table by date, replacing only the dates imported.

    A day whose array is empty is stored as one row without a position, so that
    it too replaces what an earlier import stored.
    """
    entry = T.StructType([f for f in schemas.ARCHIVED_ENTRY.fields if f.name not in ("search_date", "position")])
    entries = _dated_entries(spark, archive, entry)
    write_snapshot(entries.select("search_date", F.col("_pos").cast("int").alias("position"), "_e.*"), path, gather=False)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The table written by ``import_archive``, one row per search entry."""
    df = spark.read.schema(schemas.ARCHIVED_ENTRY).parquet(path)
    return df.where("position IS NOT NULL").select(*schemas.ARCHIVED_ENTRY.names)


#: Most bytes that file systems allow in a folder name.
FOLDER_BYTES = 255


def folder_value(value, folder: str) -> Column:
    """A partition folder value: the text itself, or a prefix and a hash if the name gets too long.

    The folder is called ``folder=value``, and Spark writes special characters
    of the value as three.  A shortened name stays unique through the hash.
    """
    v = F.col(value) if isinstance(value, str) else value
    special = F.regexp_replace(v, r"[^\x00-\x1F\x7F\"#%'*/:=?\\{}\[\]^]", "")
    size = F.octet_length(v) + 2 * F.length(special) + len(folder) + 1
    short = F.concat(F.substring(v, 1, 40), F.lit("~"), F.substring(F.sha2(v, 256), 1, 16))
    return F.when(size <= FOLDER_BYTES, v).otherwise(short)


def export_by_product(cleaned: DataFrame, path: str) -> None:
    """One JSON Lines extract per day and product, in folders named after them.

    Spark escapes slashes and other special characters in folder names;
    names too long for a folder are shortened (``folder_value``).  The rows
    keep every column, so the product's full name, with its accents, commas
    and case, reads back unchanged from the files.
    """
    parts = {
        "date": F.col("search_date"),
        "category": folder_value("product_category", "category"),
        "product": folder_value("product_name", "product"),
    }
    out = cleaned.select("*", *[c.alias(name) for name, c in parts.items()])
    # Rebalancing by folder gives about one file per folder and spreads the
    # folders over every core even when the rows are few; adaptive execution
    # still splits a folder too large for one task.
    cores = cleaned.sparkSession.sparkContext.defaultParallelism
    write_jsonl(out.hint("rebalance", cores, *parts), path, partition_by=list(parts))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-product extracts back, using the columns stored in the files."""
    return read_jsonl(spark, path, schemas.CLEANED_LISTING)
