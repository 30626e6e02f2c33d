"""How well a story's title suits the category that the curator posts in, learnt from the destination's posts.

The model is naive Bayes over the words that a title has and those that it lacks. It needs only how
many posts of each kind hold a word, so learning is one grouped count, and scoring one join of
words. Words are runs between white space, as written. Weights are whole numbers,
whose sums don't depend on the order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrelay.config import DEFAULTS, Settings
from feedrelay.sinks.materialize import settle

#: Posts, of the usual mix of kinds, that every word is taken to have occurred in besides those seen.
PRIOR_POSTS = 5
_UNIT = 1 << 20


def _words(title: Column) -> Column:
    return F.array_distinct(F.filter(F.split(title, r"\s+"), lambda word: word != ""))


def _weight(odds: Column) -> Column:
    return F.round(F.log(odds) * _UNIT).cast("bigint")


def story_relevance(ledger: DataFrame, current: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The score of each story's title."""
    scores, _ = title_scores(ledger, current, settings)
    return current.join(scores, "title", "left").select("item_id", "title", "relevance")


def title_scores(ledger: DataFrame, titled: DataFrame, settings: Settings = DEFAULTS) -> tuple[DataFrame, float | None]:
    """Each distinct title's probability to belong to the category, as ``relevance``, and the category's share of the posts.

    Both are null if there is nothing to learn from. The curator's own posts
    teach nothing, as they are all filed under that category.
    """
    learnt = ledger.filter(F.col("user_name") != settings.relay_user).select("title", (F.col("category") == settings.category).alias("fits"))
    n_posts, n_fit = learnt.agg(F.count("*"), F.count_if("fits")).first()
    titles = titled.select("title").distinct()
    if not n_posts:
        return titles.withColumn("relevance", F.lit(None).cast("double")), None
    share = (n_fit + 1) / (n_posts + 2)

    def chance(count: str, kind_share: float) -> Column:
        prior = PRIOR_POSTS * kind_share
        return (F.col(count) + prior) / (n_posts * kind_share + 2 * prior)

    counts = learnt.select("fits", F.explode(_words(F.col("title"))).alias("word")).groupBy("word").agg(
        F.count_if("fits").alias("n_fit"), F.count_if(~F.col("fits")).alias("n_other")
    )
    fit, other = chance("n_fit", share), chance("n_other", 1 - share)
    weights = settle(counts.select("word", _weight(fit / other).alias("has"), _weight((1 - fit) / (1 - other)).alias("lacks")))
    lacking = weights.agg(F.sum("lacks")).first()[0] or 0

    held = titles.select("title", F.explode(_words(F.col("title"))).alias("word")).join(weights, "word")
    sums = held.groupBy("title").agg(F.sum(F.col("has") - F.col("lacks")).alias("evidence"))
    prior = _weight(F.lit(share / (1 - share)))
    log_odds = (prior + lacking + F.coalesce("evidence", F.lit(0))) / _UNIT
    return titles.join(sums, "title", "left").select("title", (1 / (1 + F.exp(-log_odds))).alias("relevance")), n_fit / n_posts
