"""Column expressions with the null and boundary rules of the cleaning and alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metrics an alert rule can name, in the order the digest and reshapes use.
METRICS = ("min", "count", "mean", "median")


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyword_pattern(keywords: Column | str) -> Column:
    """The keywords of one search as a single pattern, or null when there are none.

    Keywords are joined into an alternation of non-capturing groups, so the
    pattern is the same for every listing of a snapshot and is compiled once
    per search instead of once per listing and keyword.  Null keywords are skipped; an empty keyword matches everything.
    """
    kws = F.filter(col_or_name(keywords), lambda k: k.isNotNull())
    return F.when(
        F.size(kws) > 0, F.concat(F.lit("(?:"), F.array_join(kws, ")|(?:"), F.lit(")"))
    )


def needs_one_by_one(keywords: Column | str) -> Column:
    """A keyword holding a backslash could use a back-reference, whose group
    number the alternation would shift: such lists are tested keyword by
    keyword."""
    return F.coalesce(
        F.exists(col_or_name(keywords), lambda k: F.instr(k, "\\") > 0), F.lit(False)
    )


def keyword_match(
    title: Column | str,
    keywords: Column | str,
    pattern: Column | str | None = None,
    one_by_one: Column | str | None = None,
) -> Column:
    """True when the lower-cased title contains a match of any keyword.

    Keywords are unanchored, case-sensitive regular expressions; only the
    title is lower-cased.  A null or empty list, or a null title, matches
    nothing; a null keyword is skipped; an empty keyword matches every title.
    ``pattern`` and ``one_by_one`` may be columns precomputed per search with
    ``keyword_pattern`` and ``needs_one_by_one``; otherwise they are derived
    from ``keywords`` on each row.
    """
    title_lower = F.lower(col_or_name(title))
    kws = col_or_name(keywords)
    pattern = keyword_pattern(kws) if pattern is None else col_or_name(pattern)
    one_by_one = needs_one_by_one(kws) if one_by_one is None else col_or_name(one_by_one)
    each = F.exists(kws, lambda k: F.coalesce(F.regexp_like(title_lower, k), F.lit(False)))
    matched = (
        F.when(pattern.isNull(), F.lit(False))
        .when(one_by_one, each)
        # Unlike regexp_like, this keeps the compiled pattern from one listing to the next.
        .otherwise(F.regexp_instr(title_lower, pattern) > 0)
    )
    return F.coalesce(matched, F.lit(False))


def is_new(condition: Column | str) -> Column:
    """Condition exactly 'new'; null and every other value are not."""
    return F.coalesce(col_or_name(condition) == F.lit("new"), F.lit(False))


def cheap_free_shipping(
    price: Column | str, shipping_free: Column | str, threshold: float
) -> Column:
    """Free shipping with a price strictly below ``threshold``; unknowns are not."""
    return F.coalesce(
        (col_or_name(shipping_free) == F.lit(True))
        & (col_or_name(price) < F.lit(float(threshold))),
        F.lit(False),
    )


def interest_free(rate: Column | str) -> Column:
    """Instalment rate exactly 0; a null rate is not."""
    return col_or_name(rate).eqNullSafe(F.lit(0.0))


def outside_band(
    price: Column | str,
    median: Column | str,
    stddev: Column | str,
    k: float = 2.0,
    tolerance: float = 1e-9,
) -> Column:
    """Price farther than ``k`` deviations from the median.

    A row lying on the bound up to rounding noise stays: the bound is widened
    by a relative ``tolerance``.  A null price or a null deviation (fewer than
    two prices) never counts as outside.
    """
    distance = F.abs(col_or_name(price) - col_or_name(median))
    bound = F.lit(k) * col_or_name(stddev) * F.lit(1.0 + tolerance)
    return F.coalesce(distance > bound, F.lit(False))


def variation(old: Column | str, new: Column | str) -> Column:
    """``|old - new| / new``: infinity when only ``new`` is 0, null when both are."""
    old_c, new_c = col_or_name(old), col_or_name(new)
    return (
        F.when(new_c.isNull() | old_c.isNull(), F.lit(None).cast("double"))
        .when((new_c == 0) & (old_c == 0), F.lit(None).cast("double"))
        .when(new_c == 0, F.lit(float("inf")))
        .otherwise(F.try_divide(F.abs(old_c - new_c), new_c))
    )


def metric_value(metric: Column | str, prefix: str = "", suffix: str = "") -> Column:
    """The statistic an alert rule names, as a double; null for unknown names."""
    m = col_or_name(metric)
    expr = None
    for name in METRICS:
        value = F.col(f"{prefix}{name}{suffix}").cast("double")
        expr = F.when(m == name, value) if expr is None else expr.when(m == name, value)
    return expr


def fixed(value: Column | str, decimals: int) -> Column:
    """Text with exactly ``decimals`` places; Infinity as such.

    Halves round away from zero on the value's shortest decimal form, as a
    reader sees it: 0.125 gives 0.13 and 2.675 gives 2.68.
    """
    return F.format_string(f"%.{decimals}f", col_or_name(value))


def plain(value: Column | str) -> Column:
    """A number as plain decimal text without trailing zeros (0.0001, not 1.0E-4)."""
    # Room for every digit of the smallest double.
    text = F.format_string("%.340f", col_or_name(value))
    return F.regexp_replace(text, r"\.?0+$", "")


def label(category: Column | str, name: Column | str) -> Column:
    """Product label: category, a space, name."""
    return F.concat(col_or_name(category), F.lit(" "), col_or_name(name))


def title_tokens(text: Column | str) -> Column:
    """Lower-cased words: runs of letters and digits, empty pieces dropped."""
    pieces = F.split(F.lower(col_or_name(text)), r"[^\p{L}\p{N}]+")
    return F.filter(pieces, lambda t: F.length(t) > 0)
