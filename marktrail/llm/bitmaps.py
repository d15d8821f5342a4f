"""Bitmaps of bounded size that tell tasks which codes can occur elsewhere.

A code whose bit is not set is certainly missing.  One whose bit is set may be
missing too, so what a bitmap lets through must still be checked or joined.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits per row, and the exponents between which a bitmap's size is held (4 KB and 128 MB).
BITS_EACH = 16
EXPONENTS = (15, 30)
#: Bits in a bitmap that Spark builds per bucket.
BUCKET_BITS = 32_768


def bitmap(rows: DataFrame, code: Column) -> np.ndarray:
    """Bits of ``code``, a long, over all rows; ``rows`` is read twice and should be stored."""
    least, most = EXPONENTS
    size = 2 ** min(max((BITS_EACH * rows.count()).bit_length(), least), most)
    place = code.bitwiseAND(F.lit(size - 1)) + 1
    buckets = (
        rows.select(place.alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        .collect()
    )
    bits = np.zeros((size // BUCKET_BITS, BUCKET_BITS // 8), np.uint8)
    for row in buckets:
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def holds(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether the bit of each unsigned code is set."""
    at = codes & np.uint64(8 * len(bits) - 1)
    return bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1
