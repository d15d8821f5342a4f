"""Exact medians and other ranks that do not put a whole group into one task.

Spark's ``median`` aggregate merges, per group, a map of every distinct value
into a single task.  When one product holds a large share of all listings,
that map is the whole group.  ``exact_ranks`` instead

1. finds, per group, a narrow band of values around the wanted rank with
   ``percentile_approx`` (a mergeable sketch, combined map-side), and
2. counts the values below the band and gathers only the values strictly
   inside it, again combined map-side,

then picks the ranks exactly from those counts.  The band holds about
``6 n / accuracy`` values.  Values equal to either band edge are counted,
not gathered, so heavy ties cost nothing.  A group whose ranks fall outside
its band (the sketch's error bound makes this not expected) is done again with
a wider one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marktrail.functions.joins import broadcast_if_small, hot_keys_split
from marktrail.session import ensure_checkpoint_dir

DEFAULT_ACCURACY = 10000


def _value_at(rank: Column) -> Column:
    """Value at 1-based ``rank`` of the compressed band, null when outside it."""
    r = rank - F.col("_lt")
    mid_n = F.size("_mid")
    return (
        F.when(r < 1, F.lit(None).cast("double"))
        .when(r <= F.col("_eq_lo"), F.col("_lo"))
        .when(r <= F.col("_eq_lo") + mid_n, F.element_at("_mid", (r - F.col("_eq_lo")).cast("int")))
        .when(r <= F.col("_eq_lo") + mid_n + F.col("_eq_hi"), F.col("_hi"))
    )


def band_counts(df: DataFrame, bounds: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group of ``bounds``: its columns, the values inside the band, and counts around them."""
    lo, hi, x = F.col("_lo"), F.col("_hi"), F.col("_v")
    return (
        df.select(*keys, F.col(value).alias("_v"))
        .join(bounds, list(keys))
        .groupBy(*keys)
        .agg(
            *[F.any_value(c).alias(c) for c in bounds.columns if c not in keys],
            F.count_if(x < lo).alias("_lt"),
            F.count_if(x == lo).alias("_eq_lo"),
            F.count_if((x == hi) & (hi != lo)).alias("_eq_hi"),
            F.array_sort(F.collect_list(F.when((x > lo) & (x < hi), x))).alias("_mid"),
        )
    )


def exact_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fraction: float,
    ranks: Callable[[Column], tuple[Column, Column]],
    name: str,
    extra_aggs: Sequence[Column] = (),
    accuracy: int = DEFAULT_ACCURACY,
    margin: float | None = None,
) -> DataFrame:
    """Per group of ``keys``: ``extra_aggs`` and the mean of the values at two ranks.

    ``ranks`` turns a group's count of non-null values into two 1-based ranks,
    which lie at about ``fraction`` of the group; they may be the same.  The
    result is null for a group without values.  ``extra_aggs`` are ordinary
    aggregate columns (count, mean, min, ...) computed in the first pass.
    ``df`` is scanned twice, so it should be a table scan or a checkpointed
    frame rather than an expensive derivation.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = list(keys)
    margin = 3.0 / accuracy if margin is None else margin
    v = F.col(value)
    if margin < 1:
        around = [max(0.0, fraction - margin), min(1.0, fraction + margin)]
        band = F.percentile_approx(v, around, accuracy)
    else:
        band = F.array(F.min(v), F.max(v))
    first = df.groupBy(*keys).agg(*extra_aggs, F.count(v).alias("_n"), band.alias("_band"))
    extra = [c for c in first.columns if c not in (*keys, "_n", "_band")]
    bounds = first.select(
        *keys, *extra, "_n", F.col("_band")[0].alias("_lo"), F.col("_band")[1].alias("_hi")
    ).checkpoint()
    low, high = ranks(F.col("_n"))
    with hot_keys_split(spark):
        picked = (
            band_counts(df, broadcast_if_small(bounds), keys, value)
            .select(*keys, *extra, "_n", ((_value_at(low) + _value_at(high)) / 2).alias(name))
            .checkpoint()
        )
    found = picked.select(*keys, *extra, name)
    outside = (F.col("_n") > 0) & F.col(name).isNull()
    missed = picked.where(outside).select(*keys)
    if missed.isEmpty():
        return found
    again = exact_ranks(
        df.join(missed, keys, "left_semi"), keys, value, fraction, ranks, name, extra_aggs, accuracy, margin * 10
    )
    return picked.where(~outside).select(*found.columns).unionByName(again)


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    extra_aggs: Sequence[Column] = (),
    median_name: str = "median",
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """``exact_ranks`` at the middle: the mean of the two middle values for an even count."""
    return exact_ranks(
        df,
        keys,
        value,
        0.5,
        lambda n: (F.floor((n + 1) / 2), F.floor(n / 2) + 1),
        median_name,
        extra_aggs,
        accuracy,
    )
