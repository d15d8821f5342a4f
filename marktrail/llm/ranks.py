"""Consecutive positions in a total order, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktrail.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def with_rank(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``rank``, its position from 0 in the order of the columns ``order``.

    Rows that are equal in ``order`` take consecutive positions in any order.
    The result is checkpointed, so pass only the columns that are needed.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    placed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright("_place", _ROW_BITS)
    # One row per partition.
    counts = sorted(placed.groupBy(part.alias("part")).count().collect())
    offsets, total = [], 0
    for number, count in counts:
        offsets.append((number, total))
        total += count
    before = F.broadcast(spark.createDataFrame(offsets, "_part long, _before long"))
    inside = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        placed.join(before, part == F.col("_part"))
        .withColumn("rank", F.col("_before") + inside)
        .drop("_place", "_part", "_before")
    )
