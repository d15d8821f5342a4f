"""Reading the monitoring tables with their explicit schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marktrail import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with a fixed schema; filters and pruning reach the scan."""
    return spark.read.schema(schema).parquet(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a warehouse table over JDBC, split into parallel range reads.

    ``partition_column`` with its bounds turns one query into
    ``num_partitions`` range queries; filters on the result still reach the
    database.  The result is cast to the table's schema.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", str(num_partitions or 8))
        )
    df = reader.load()
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def append_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None
) -> None:
    """Append rows to a warehouse table over JDBC, matching columns by name."""
    writer = df.write.mode("append").format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


class Tables:
    """The monitoring tables kept as ``<name>.parquet`` in one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name), schemas.TABLE_SCHEMAS[name])

    def watchlist(self) -> DataFrame:
        return self.read("watchlist")

    def search_pages(self) -> DataFrame:
        return self.read("search_pages")

    def search_runs(self) -> DataFrame:
        return self.read("search_runs")

    def listing_snapshots(self) -> DataFrame:
        return self.read("listing_snapshots")

    def products_filtered(self) -> DataFrame:
        return self.read("products_filtered")

    def price_analysis(self) -> DataFrame:
        return self.read("price_analysis")

    def alert_rules(self) -> DataFrame:
        return self.read("alert_rules")


def read_if_present(spark: SparkSession, path: str, schema, source_format: str = "parquet") -> DataFrame:
    """The table at ``path``, or an empty one of ``schema`` if there is none yet."""
    try:
        return spark.read.schema(schema).format(source_format).load(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
