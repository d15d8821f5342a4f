"""Broadcasting only a side whose counted size is within the bound."""

from marktrail.functions.joins import broadcast_if_small


def _has_broadcast_hint(df):
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString() or "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_small_side_is_hinted_and_large_side_is_not(spark):
    small = spark.range(10)
    assert _has_broadcast_hint(broadcast_if_small(small, max_rows=10))
    assert not _has_broadcast_hint(broadcast_if_small(small, max_rows=9))


def test_few_wide_rows_are_not_hinted(spark):
    wide = spark.range(3).selectExpr("id", "repeat('x', 1000) as text", "sequence(1, 1000) as numbers", "null as nothing")
    assert _has_broadcast_hint(broadcast_if_small(wide))
    assert not _has_broadcast_hint(broadcast_if_small(wide, max_bytes=10_000))
    assert not _has_broadcast_hint(broadcast_if_small(wide.drop("text"), max_bytes=9_000))
