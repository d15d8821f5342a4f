"""Suggesting exclusion keywords: words that mark listings with outlying prices.

Accessories and bundles show up as price outliers before anyone has written a
keyword against them.  A word that is markedly more frequent in the titles of
trimmed listings than in those of kept ones is likely to name such a thing.
"""

from __future__ import annotations

from statistics import NormalDist

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marktrail.functions.columns import title_tokens
from marktrail.functions.joins import broadcast_if_small
from marktrail.session import ensure_checkpoint_dir

ERROR_RATE = 0.05


@F.pandas_udf(DoubleType())
def _critical_score(words: pd.Series, rate: pd.Series) -> pd.Series:
    """Score that chance exceeds in one of ``words`` tests with probability ``rate`` (one degree of freedom)."""
    return pd.Series([NormalDist().inv_cdf(r / n / 2) ** 2 for n, r in zip(words, rate)])


def _part(observed, row, column, total):
    """One cell's part of the log-likelihood ratio; an empty cell adds nothing."""
    return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(0.0)


def suggest_keywords(judged: DataFrame, searches: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """How each title word of a category splits trimmed from kept listings.

    ``judged`` holds (category, id, title, outlier), one row per listing and day;
    an id counts once and is trimmed if it was an outlier on any day.
    ``searches`` holds (category, search_terms), whose words are never suggested,
    since searches need them.  ``score`` is the log-likelihood ratio of the word
    against the split.  A word is ``suggested`` if its share is higher among
    trimmed ids and its score is significant at ``error_rate`` after correction
    for the number of words tested in its category.
    """
    ensure_checkpoint_dir(judged.sparkSession)
    rows = judged.where("id is not null and title is not null")
    ids = rows.groupBy("category", "id").agg(F.max("outlier").alias("outlier")).checkpoint()
    needed = searches.select("category", F.explode(title_tokens("search_terms")).alias("word")).distinct()
    words = (
        rows.select("category", "id", F.explode(F.array_distinct(title_tokens("title"))).alias("word"))
        .distinct()
        .join(ids, ["category", "id"])
        .groupBy("category", "word")
        .agg(F.count_if("outlier").alias("trimmed"), F.count_if(~F.col("outlier")).alias("kept"))
        .join(needed, ["category", "word"], "left_anti")
        .checkpoint()
    )
    totals = ids.groupBy("category").agg(
        F.count_if("outlier").alias("all_trimmed"), F.count_if(~F.col("outlier")).alias("all_kept")
    )
    # One row per category.
    limits = (
        words.groupBy("category")
        .agg(F.count(F.lit(1)).alias("words"))
        .join(totals, "category")
        .withColumn("critical", _critical_score("words", F.lit(error_rate)))
        .checkpoint()
    )
    trimmed, kept = F.col("trimmed").cast("double"), F.col("kept").cast("double")
    all_trimmed, all_kept = F.col("all_trimmed").cast("double"), F.col("all_kept").cast("double")
    holding, total = trimmed + kept, all_trimmed + all_kept
    score = 2 * (
        _part(trimmed, holding, all_trimmed, total)
        + _part(kept, holding, all_kept, total)
        + _part(all_trimmed - trimmed, total - holding, all_trimmed, total)
        + _part(all_kept - kept, total - holding, all_kept, total)
    )
    return (
        words.join(broadcast_if_small(limits), "category")
        .withColumn("score", score)
        .select(
            "category",
            "word",
            "trimmed",
            "kept",
            "score",
            # Shares compared by products, so that a category without kept or trimmed ids needs no division.
            ((trimmed * all_kept > kept * all_trimmed) & (F.col("score") > F.col("critical"))).alias("suggested"),
        )
    )
