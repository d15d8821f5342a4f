"""Which known listings a saved search finds: every search word in the title.

Titles and search terms are lower-cased and split into runs of letters and
digits.  A search matches a title when the title's words include all of the
search's words.

Joining on every word would pair a search with every title sharing its most
common word (a brand, say).  Instead each search is joined only on its
rarest word, counted over the catalogue, and the candidates are then checked
for the remaining words.  The candidates are as few as the rarest word
allows, and a common word never fans out.  Title words that no search holds
are dropped before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktrail.functions.columns import title_tokens
from marktrail.functions.joins import broadcast_if_small
from marktrail.session import ensure_checkpoint_dir


def listing_catalogue(snapshots: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct (id, title) pairs with a title, from snapshots and page results."""
    from_snapshots = snapshots.select(F.explode("data").alias("l")).select("l.id", "l.title")
    from_pages = pages.select(F.explode("results").alias("r")).select("r.id", "r.title")
    return from_snapshots.unionByName(from_pages).where(F.col("title").isNotNull()).distinct()


def match_titles(watchlist: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(search_id, id, title) for every catalogue title holding all the search's words.

    The tokenised catalogue feeds both the word counts and the candidate
    join, so it is checkpointed (to the shared checkpoint folder) once
    instead of being deduplicated and tokenised twice.
    """
    ensure_checkpoint_dir(catalogue.sparkSession)
    items = catalogue.select(
        "id", "title", F.array_distinct(title_tokens("title")).alias("words")
    ).checkpoint(eager=True)
    searches = watchlist.select(
        "search_id", F.array_distinct(title_tokens("search_terms")).alias("terms")
    ).where(F.size("terms") > 0)
    searched = searches.select(F.explode("terms").alias("word")).distinct().checkpoint()
    postings = items.select("id", "title", "words", F.explode("words").alias("word")).join(
        broadcast_if_small(searched), "word", "left_semi"
    )
    frequency = postings.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarest = (
        searches.select("search_id", "terms", F.explode("terms").alias("word"))
        .join(frequency, "word", "left")
        .groupBy("search_id", "terms")
        .agg(F.min_by("word", F.struct(F.coalesce("df", F.lit(0)), F.col("word"))).alias("word"),
             F.min(F.coalesce("df", F.lit(0))).alias("df"))
        .where(F.col("df") > 0)
    )
    candidates = postings.join(broadcast_if_small(rarest.checkpoint()), "word")
    return candidates.where(F.size(F.array_except("terms", "words")) == 0).select(
        "search_id", "id", "title"
    ).distinct()
