"""Following price levels over time: an index per category and lasting shifts per product."""

from __future__ import annotations

import heapq
import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marktrail.functions.joins import broadcast_if_small
from marktrail.session import ensure_checkpoint_dir

INDEX_BASE = 100.0
SHIFT_PENALTY = 0.2
SHORTEST_STRETCH = 3

_SHIFTS = (
    "product_category string, product_name string, from_date date, to_date date, "
    "days long, level double, ratio double"
)


def category_price_index(listings: DataFrame) -> DataFrame:
    """Chained price index of each category over the offers seen on two successive days.

    An offer is a listing id within a category; its price is its lowest of the
    day.  ``price_ratio`` is the geometric mean of its changes since the
    category's day before, so offers that come or go don't move the index.  The
    first day has the index 100 and no ratio; a day without matched offers keeps
    the index.  Only prices above 0 count.

    Each offer is compared with its own day before, so no two offers meet and a
    large category is spread over all tasks.
    """
    ensure_checkpoint_dir(listings.sparkSession)
    offers = (
        listings.where(F.col("price") > 0)
        .groupBy("product_category", "id", "search_date")
        .agg(F.min("price").alias("price"))
        .checkpoint()
    )
    by_day = Window.partitionBy("product_category").orderBy("search_date")
    days = (
        offers.select("product_category", "search_date")
        .distinct()
        .withColumn("day_before", F.lag("search_date").over(by_day))
        .checkpoint()
    )
    own = Window.partitionBy("product_category", "id").orderBy("search_date")
    moves = offers.select(
        "product_category",
        "search_date",
        F.lag("search_date").over(own).alias("seen_before"),
        F.log(F.col("price") / F.lag("price").over(own)).alias("change"),
    ).where("seen_before is not null")
    # One row per category and day.
    matched = (
        moves.join(broadcast_if_small(days), ["product_category", "search_date"])
        .where(F.col("seen_before") == F.col("day_before"))
        .groupBy("product_category", "search_date")
        .agg(F.count(F.lit(1)).alias("matched_offers"), F.avg("change").alias("change"))
    )
    change = F.coalesce("change", F.lit(0.0))
    return days.join(matched, ["product_category", "search_date"], "left").select(
        "product_category",
        "search_date",
        F.coalesce("matched_offers", F.lit(0)).alias("matched_offers"),
        F.when(F.col("day_before").isNotNull(), F.exp(change)).alias("price_ratio"),
        (INDEX_BASE * F.exp(F.sum(change).over(by_day))).alias("price_index"),
    )


class _Spread:
    """Sum of the distances of added numbers from their median."""

    def __init__(self) -> None:
        self.low: list[float] = []
        self.high: list[float] = []
        self.low_sum = self.high_sum = 0.0

    def add(self, value: float) -> None:
        # The lower half, kept negated, holds the middle value of an odd count.
        moved = heapq.heappushpop(self.high, value)
        self.high_sum += value - moved
        heapq.heappush(self.low, -moved)
        self.low_sum += moved
        if len(self.low) > len(self.high) + 1:
            moved = -heapq.heappop(self.low)
            heapq.heappush(self.high, moved)
            self.low_sum -= moved
            self.high_sum += moved

    def total(self) -> float:
        odd = len(self.low) - len(self.high)
        return self.high_sum - self.low_sum - odd * self.low[0]


def best_cut(values: list[float], penalty: float, shortest: int) -> list[int]:
    """Starts of the stretches with the smallest total of distances from their medians.

    Each stretch adds ``penalty`` and has ``shortest`` values or more; a shorter
    series is one stretch.  Dynamic programming over the end of the last stretch:
    a start that is already worse than a new cut at some point can't win after the
    next ``shortest`` values and is dropped, so few starts are followed at once.
    """
    count = len(values)
    best, previous = [0.0] + [math.inf] * count, [0] * (count + 1)
    open_starts: dict[int, _Spread] = {}
    dropped_at: dict[int, int] = {}
    for end in range(1, count + 1):
        begun = end - 1
        if best[begun] < math.inf:
            open_starts[begun] = _Spread()
        for start, spread in open_starts.items():
            spread.add(values[end - 1])
            if end - start >= shortest:
                total = best[start] + penalty + spread.total()
                if total < best[end]:
                    best[end], previous[end] = total, start
        for start, spread in open_starts.items():
            if best[start] + spread.total() > best[end] + 1e-9:
                dropped_at.setdefault(start, end + shortest)
        for start in [start for start, last in dropped_at.items() if last <= end]:
            open_starts.pop(start, None)
            del dropped_at[start]
    if best[count] == math.inf:
        return [0]
    starts, end = [], count
    while end:
        end = previous[end]
        starts.append(end)
    return starts[::-1]


def price_level_shifts(
    stats: DataFrame, penalty: float = SHIFT_PENALTY, shortest: int = SHORTEST_STRETCH
) -> DataFrame:
    """Stretches of days over which each product's median price kept its level.

    The logarithms of the medians are cut so that ``penalty`` per stretch plus the
    distances from each stretch's own median are smallest.  A spike shorter than
    ``shortest`` days never makes a stretch.  ``level`` is the stretch's median
    price and ``ratio`` compares it with the stretch before.  Medians that aren't
    finite and above 0 are left out; missing days aren't filled.

    A task holds one product's series, which has a row per calendar day.
    """

    def cut(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["search_date"].to_pylist(), table["level"].to_pylist()))
        starts = best_cut([level for _, level in rows], penalty, shortest)
        found, before = [], None
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            ordered = sorted(level for _, level in rows[start:end])
            middle = (ordered[(end - start - 1) // 2] + ordered[(end - start) // 2]) / 2
            found.append(
                {
                    "product_category": table["product_category"][0].as_py(),
                    "product_name": table["product_name"][0].as_py(),
                    "from_date": rows[start][0],
                    "to_date": rows[end - 1][0],
                    "days": end - start,
                    "level": math.exp(middle),
                    "ratio": None if before is None else math.exp(middle - before),
                }
            )
            before = middle
        return pa.Table.from_pylist(found, _ARROW_SHIFTS)

    usable = (F.col("median") > 0) & (F.col("median") < math.inf)
    return (
        stats.where(usable)
        .select("product_category", "product_name", "search_date", F.log("median").alias("level"))
        .groupBy("product_category", "product_name")
        .applyInArrow(cut, _SHIFTS)
    )


_ARROW_SHIFTS = pa.schema(
    [
        ("product_category", pa.string()),
        ("product_name", pa.string()),
        ("from_date", pa.date32()),
        ("to_date", pa.date32()),
        ("days", pa.int64()),
        ("level", pa.float64()),
        ("ratio", pa.float64()),
    ]
)
