"""Alert rules: validation, scope matching, trailing baselines and the digest.

A rule names a product scope (category and name, either of which may be the
reserved word ``all``), a metric, a look-back period in days and a threshold.
For a product with statistics on day ``d`` the rule compares the metric on
``d`` (``new_value``) with its plain average over the product's rows dated
``d - period`` to ``d`` (``old_value``) and fires when
``|old - new| / new`` is strictly above the threshold.

Rules are rows, never SQL text: scope matching is an equi-join on scope keys,
so a million rules plan the same way as five.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktrail import schemas
from marktrail.functions import columns as C
from marktrail.functions.median import exact_ranks
from marktrail.operators.stats import PRODUCT, PRODUCT_DAY, trailing_averages
from marktrail.session import ensure_checkpoint_dir

WILDCARD = "all"
RULE_FIELDS = ["rule_id", "type", "period", "threshold"]


def rule_violations(rules: DataFrame) -> DataFrame:
    """Per rule: the reasons it cannot be evaluated, in a fixed order.

    ``unknown_type`` (not exactly min, count, mean or median),
    ``bad_period`` (null or below 1), ``null_threshold`` and ``null_scope``.
    A scope that matches no product is not a violation.
    """
    checks = [
        F.when(
            F.col("type").isNull() | ~F.col("type").isin(*C.METRICS), F.lit("unknown_type")
        ),
        F.when(F.col("period").isNull() | (F.col("period") < 1), F.lit("bad_period")),
        F.when(F.col("threshold").isNull(), F.lit("null_threshold")),
        F.when(F.col("category").isNull() | F.col("name").isNull(), F.lit("null_scope")),
    ]
    found = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return rules.withColumn("violations", found).withColumn(
        "valid", F.size("violations") == 0
    )


def valid_rules(rules: DataFrame) -> DataFrame:
    """Only the rules that can be evaluated."""
    return rule_violations(rules).where("valid").drop("violations", "valid")


def validate_rules(rules: DataFrame) -> DataFrame:
    """Rule id, validity and violations, one row per rule."""
    return rule_violations(rules).select("rule_id", "valid", "violations")


def scope_keys(products: DataFrame) -> DataFrame:
    """Each product row once per scope that covers it.

    A product (c, n) is covered by rules scoped (c, n), (all, n), (c, all)
    and (all, all).  Exploding those four keys turns scope matching into an
    equi-join with the rules instead of a nested-loop join.
    """
    cat, name, all_ = F.col("product_category"), F.col("product_name"), F.lit(WILDCARD)
    keys = F.array_distinct(
        F.array(
            F.struct(cat.alias("scope_category"), name.alias("scope_name")),
            F.struct(all_.alias("scope_category"), name.alias("scope_name")),
            F.struct(cat.alias("scope_category"), all_.alias("scope_name")),
            F.struct(all_.alias("scope_category"), all_.alias("scope_name")),
        )
    )
    return products.select("*", F.explode(keys).alias("_scope")).select(
        *products.columns, "_scope.scope_category", "_scope.scope_name"
    )


def match_rules(products: DataFrame, rules: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Pair product rows with the rules whose scope covers them.

    ``extra_keys`` are further equality keys shared by both sides, such as
    the period.  Scope values compare exactly; ``All`` is not the wildcard.
    """
    r = rules.select(
        F.col("category").alias("scope_category"),
        F.col("name").alias("scope_name"),
        *RULE_FIELDS,
        *[k for k in extra_keys if k not in RULE_FIELDS],
    )
    return (
        scope_keys(products)
        .join(r, ["scope_category", "scope_name", *extra_keys])
        .drop("scope_category", "scope_name")
    )


def valid_periods(rules: DataFrame) -> list[int]:
    """Distinct look-back periods of the valid rules (configuration-sized)."""
    rows = valid_rules(rules).select("period").distinct().collect()
    return sorted(int(r["period"]) for r in rows)


def latest_day(stats: DataFrame) -> dt.date | None:
    """Latest search date in a statistics table."""
    return stats.agg(F.max("search_date")).first()[0]


def score_rules(
    stats: DataFrame,
    rules: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    include_today: bool = True,
    integer_average: bool = False,
) -> DataFrame:
    """Every valid rule scored for every covered product-day in ``[start, end]``.

    One window per distinct rule period computes the trailing averages of all
    four metrics once per product and day; rules then pick their metric.
    The history is read from ``start - max(period)`` so that baselines at the
    start of the range are complete, and cut to the range after the windows.
    """
    ok = valid_rules(rules)
    periods = valid_periods(rules)
    if not periods:
        return _empty_scores(stats)
    history = stats
    if end is not None:
        history = history.where(F.col("search_date") <= F.lit(end))
    if start is not None:
        history = history.where(
            F.col("search_date") >= F.date_sub(F.lit(start), max(periods))
        )
    trailing = trailing_averages(history, periods, include_today, integer_average)
    if start is not None:
        trailing = trailing.where(F.col("search_date") >= F.lit(start))
    if not include_today:
        trailing = trailing.where(F.col("days_used") > 0)
    scored = match_rules(trailing, ok, ["period"])
    new_value = C.metric_value("type")
    old_value = C.metric_value("type", suffix="_avg")
    return scored.select(
        "search_date",
        "rule_id",
        F.col("type").alias("alert_type"),
        F.col("period").alias("alert_period"),
        F.col("threshold").alias("alert_threshold"),
        *PRODUCT,
        C.label("product_category", "product_name").alias("category_and_name"),
        new_value.alias("new_value"),
        old_value.alias("old_value"),
        "days_used",
    ).withColumn("variation", C.variation("old_value", "new_value"))


def _empty_scores(stats: DataFrame) -> DataFrame:
    spark = stats.sparkSession
    return spark.createDataFrame([], schemas.ALERTS).withColumn(
        "days_used", F.lit(None).cast("int")
    )


def fires(scores: DataFrame) -> DataFrame:
    """Scores whose variation is strictly above the threshold (null never fires)."""
    return scores.where(
        F.coalesce(F.col("variation") > F.col("alert_threshold"), F.lit(False))
    ).select(*schemas.ALERT_COLUMNS)


def alert_history(stats: DataFrame, rules: DataFrame) -> DataFrame:
    """Alerts of every valid rule on every day of the statistics, in one job."""
    return fires(score_rules(stats, rules))


def evaluate_alerts(
    stats: DataFrame,
    rules: DataFrame,
    day: dt.date | None = None,
    include_today: bool = True,
    integer_average: bool = False,
) -> DataFrame:
    """The alerts of one day (default: the latest day of the statistics).

    Without ``include_today`` the baseline covers the preceding days only,
    and products with no row in them give no pair.  ``integer_average``
    truncates the baseline of the integer count.
    """
    day = day or latest_day(stats)
    if day is None:
        return fires(_empty_scores(stats))
    return fires(score_rules(stats, rules, day, day, include_today, integer_average))


def baseline_variation(
    stats: DataFrame, rules: DataFrame, day: dt.date | None = None
) -> DataFrame:
    """Every valid rule and covered product on ``day`` with its score and whether it fires."""
    day = day or latest_day(stats)
    if day is None:
        scores = _empty_scores(stats)
    else:
        scores = score_rules(stats, rules, day, day)
    return scores.select(
        "rule_id",
        *PRODUCT,
        "new_value",
        "old_value",
        "variation",
        F.coalesce(F.col("variation") > F.col("alert_threshold"), F.lit(False)).alias("fires"),
    )


def rule_scope_matches(
    stats: DataFrame, rules: DataFrame, day: dt.date | None = None
) -> DataFrame:
    """Valid rules paired with covered products that have rows in the look-back."""
    day = day or latest_day(stats)
    periods = valid_periods(rules)
    if day is None or not periods:
        return stats.sparkSession.createDataFrame(
            [], "rule_id bigint, product_category string, product_name string, "
            "days_in_range int, has_today boolean"
        )
    history = stats.where(
        (F.col("search_date") <= F.lit(day))
        & (F.col("search_date") >= F.date_sub(F.lit(day), max(periods)))
    ).select(*PRODUCT_DAY)
    paired = match_rules(history, valid_rules(rules)).where(
        F.col("search_date") >= F.date_sub(F.lit(day), F.col("period"))
    )
    return paired.groupBy("rule_id", *PRODUCT).agg(
        F.count(F.lit(1)).cast("int").alias("days_in_range"),
        F.bool_or(F.col("search_date") == F.lit(day)).alias("has_today"),
    )


def rule_scope_coverage(
    stats: DataFrame, rules: DataFrame, day: dt.date | None = None
) -> DataFrame:
    """Per rule, valid or not: how many products with a row on ``day`` it covers."""
    day = day or latest_day(stats)
    checked = rule_violations(rules)
    today = stats.where(F.col("search_date") == F.lit(day)).select(*PRODUCT).distinct()
    reached = (
        match_rules(today, checked.where(F.col("category").isNotNull() & F.col("name").isNotNull()))
        .groupBy("rule_id")
        .agg(F.count_distinct(*PRODUCT).alias("products_today"))
    )
    return checked.join(reached, "rule_id", "left").select(
        "rule_id", "valid", F.coalesce("products_today", F.lit(0)).cast("long").alias("products_today")
    )


def suggest_thresholds(stats: DataFrame, rules: DataFrame, one_in: int = 20) -> DataFrame:
    """Per rule: the smallest threshold above which at most one in ``one_in`` of its cases lies.

    A rule's cases are the product-days that it covers and whose variation is
    known.  Rules need a known type and a period of at least 1; a rule without
    a threshold has raised no alerts, and one without cases gets no suggestion.
    """
    ensure_checkpoint_dir(stats.sparkSession)
    faults = F.array_remove(F.array_remove("violations", "null_threshold"), "null_scope")
    # Rules may repeat each other in every column, so each row gets a number of its own.
    usable = (
        rule_violations(rules)
        .where(F.size(faults) == 0)
        .select(*rules.columns, F.monotonically_increasing_id().alias("row"))
        .checkpoint()
    )
    replayed = usable.withColumn("rule_id", F.col("row")).withColumn("threshold", F.coalesce("threshold", F.lit(float("inf"))))
    cases = (
        score_rules(stats, replayed)
        .where(F.col("variation").isNotNull())
        .select(F.col("rule_id").alias("row"), "variation", "alert_threshold")
        .checkpoint()
    )

    def last_usual(n):
        rank = n - F.floor(n / one_in)
        return rank, rank

    found = exact_ranks(
        cases,
        ["row"],
        "variation",
        1 - 1 / one_in,
        last_usual,
        "usual",
        [
            F.count("variation").alias("cases"),
            F.count_if(F.col("variation") > F.col("alert_threshold")).alias("alerts"),
        ],
    )
    return usable.join(found, "row", "left").select(
        "rule_id",
        F.coalesce("cases", F.lit(0)).alias("cases"),
        F.coalesce("alerts", F.lit(0)).alias("alerts"),
        F.when(F.col("usual") < 0, F.lit(0.0)).otherwise(F.col("usual")).alias("suggested_threshold"),
    )


def compare_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Alerts of two evaluations side by side: raised, withdrawn or kept, with both variations."""
    keys = ["search_date", "rule_id", *PRODUCT]
    old = before.select(*keys, F.col("variation").alias("variation_before"))
    new = after.select(*keys, F.col("variation").alias("variation_after"))
    status = (
        F.when(F.col("variation_before").isNull(), "raised")
        .when(F.col("variation_after").isNull(), "withdrawn")
        .otherwise("kept")
    )
    return old.join(new, keys, "full_outer").select(
        *keys, status.alias("status"), "variation_before", "variation_after"
    )


def alert_digest(alerts: DataFrame) -> DataFrame:
    """One message per day with alerts: a subject and one body line per alert.

    Values are rounded for display only: new and old values to 2 decimals,
    the variation to 3 (half away from zero; ``Infinity`` as such).  Lines
    are ordered by rule, category and product.  A day without alerts has no
    message.
    """
    line = F.concat_ws(
        " | ",
        F.col("category_and_name"),
        F.concat(F.lit("metric "), F.col("alert_type")),
        F.concat(F.lit("period "), F.col("alert_period").cast("string"), F.lit(" d")),
        F.concat(F.lit("new "), C.fixed("new_value", 2)),
        F.concat(F.lit("old "), C.fixed("old_value", 2)),
        F.concat(F.lit("variation "), C.fixed("variation", 3)),
        F.concat(F.lit("threshold "), C.plain("alert_threshold")),
    )
    entries = alerts.select(
        "search_date",
        F.struct("rule_id", "product_category", "product_name", line.alias("line")).alias("e"),
    )
    return (
        entries.groupBy("search_date")
        .agg(F.count(F.lit(1)).alias("alert_count"), F.array_sort(F.collect_list("e")).alias("es"))
        .select(
            "search_date",
            "alert_count",
            F.concat(
                F.lit("Price alerts for "),
                F.date_format("search_date", "yyyy-MM-dd"),
                F.lit(": "),
                F.col("alert_count").cast("string"),
                F.lit(" alert(s)"),
            ).alias("subject"),
            F.array_join(F.transform("es", lambda e: e["line"]), "\n").alias("body"),
        )
    )
