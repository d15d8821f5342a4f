"""Joining a small, already materialised side by broadcast only when its size is known."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marktrail.session import ensure_checkpoint_dir

# Rows and bytes up to which a per-group table (one row per search and day, say)
# is broadcast explicitly; above them the planner's own size-driven choice, with
# adaptive skew splitting, applies.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 128 << 20


def _column_bytes(field: T.StructField):
    """About how much memory a column's value takes in a broadcast table."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return 8 + F.coalesce(F.octet_length(column), F.lit(0))
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return 8 + F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0))
    return F.lit(8)


def is_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes.

    ``df`` should be cheap to read (a checkpointed or stored table).
    """
    size = sum((_column_bytes(field) for field in df.schema.fields), F.lit(16))
    rows, total = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return rows <= max_rows and total <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """``df`` hinted for broadcast when it ``is_small``: measuring it makes the broadcast safe."""
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def split_repeated(
    df: DataFrame, keys: Sequence[str], max_rows: int = DEFAULT_BROADCAST_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``keys`` occur once, and those whose keys occur again.

    Repeated keys are found from the key columns alone, so wide rows stay in the
    task that reads them.  If too many keys repeat for a broadcast, all rows
    count as repeated, which costs the caller one shuffle of them and no more.
    """
    ensure_checkpoint_dir(df.sparkSession)
    again = (
        df.groupBy(*[F.col(key).alias(f"_{key}") for key in keys])
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where("_rows > 1")
        .drop("_rows")
        .checkpoint()
    )
    if again.isEmpty():
        return df, df.where(F.lit(False))
    if not is_small(again, max_rows):
        return df.where(F.lit(False)), df
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    again = F.broadcast(again)
    return df.join(again, same, "left_anti"), df.join(again, same, "left_semi")


@contextmanager
def hot_keys_split(spark: SparkSession) -> Iterator[None]:
    """Let adaptive execution split a join's hot keys even if a grouping by the same keys follows.

    By default it doesn't, since the grouping then needs a shuffle of its own.
    The setting holds for jobs that run inside the block.
    """
    setting = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
