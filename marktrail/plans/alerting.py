"""Storing a day's alerts and its message so a rerun replaces them and a quiet day is recorded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktrail import schemas
from marktrail.sources.tables import read_if_present

DIGEST = "search_date date, alert_count long, subject string, body string"


def store_alerts(alerts: DataFrame, path: str, days: Sequence) -> None:
    """Write the alerts of ``days`` partitioned by date, replacing only those days.

    Every evaluated day also gets one marker row with a null rule, so a day
    without alerts still has a partition: it is recorded as evaluated, and a
    rerun that now raises nothing replaces the earlier alerts.
    """
    spark = alerts.sparkSession
    markers = spark.createDataFrame([(d,) for d in days], "search_date date")
    for f in schemas.ALERTS.fields:
        if f.name != "search_date":
            markers = markers.withColumn(f.name, F.lit(None).cast(f.dataType))
    rows = alerts.select(*schemas.ALERT_COLUMNS).unionByName(markers)
    (
        rows.hint("rebalance", "search_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("search_date")
        .parquet(path)
    )


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Stored alerts without the per-day markers."""
    df = read_if_present(spark, path, schemas.ALERTS)
    return df.where(F.col("rule_id").isNotNull()).select(*schemas.ALERT_COLUMNS)


def evaluated_days(spark: SparkSession, path: str) -> DataFrame:
    """Days whose alerts are stored, with their alert count (0 for quiet days)."""
    df = read_if_present(spark, path, schemas.ALERTS)
    return df.groupBy("search_date").agg(F.count("rule_id").alias("alerts"))


def write_digest(digest: DataFrame, path: str, days: Sequence) -> None:
    """Replace the digests of ``days``; a day without alerts gets a row without a message."""
    quiet = digest.sparkSession.createDataFrame([(day,) for day in days], "search_date date")
    (
        quiet.join(digest, "search_date", "left")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("search_date")
        .parquet(path)
    )


def read_digest(spark: SparkSession, path: str) -> DataFrame:
    """Stored digests of the days that have alerts."""
    return read_if_present(spark, path, DIGEST).where(F.col("alert_count").isNotNull())
