"""What the post ledger tells afterwards: duplicates in another spelling, and what authors' stories earned."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrelay.config import DEFAULTS, Settings
from feedrelay.functions.links import effective_url
from feedrelay.functions.times import time_bucket
from feedrelay.operators.prefix import Running, running


def bare_url(url: Column) -> Column:
    """The part of a link that its spellings share: no outer spaces, scheme or trailing slashes, A-Z in lower case."""
    plain = F.translate(F.btrim(url, F.lit(" ")), string.ascii_uppercase, string.ascii_lowercase)
    return F.rtrim(F.regexp_replace(plain, "^https?://", ""), F.lit("/"))


def missed_duplicates(decided: DataFrame, ledger: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Ordinary posts whose link was already posted in another spelling, with those spellings.

    Earlier posts of the run are counted by a running sum. For the spellings, each
    is kept once for a bare link, with the time it was first used. A spelling is posted at
    most once without force, so that requests meet few rows there.
    """
    place = F.struct("ts", "request_id")
    posts = decided.filter(F.col("outcome") == "posted").select("request_id", "ts", "item_id", "url", "skip_dupes", bare_url(F.col("url")).alias("bare"))
    posts = posts.filter(F.col("bare") != "")
    held = ledger.select("url", bare_url(F.col("url")).alias("bare")).filter(F.col("bare") != "")
    counted = running(
        posts, ["bare"], [F.col("ts"), F.col("request_id")], time_bucket(F.col("ts"), settings.bucket_seconds),
        [Running("n_earlier", "sum", F.lit(1).cast("bigint"))],
    ).filter(~F.col("skip_dupes"))
    spelled = posts.groupBy("bare", "url").agg(F.min(place).alias("first"), F.lit(0).cast("bigint").alias("n_held")).unionByName(
        held.groupBy("bare", "url").agg(F.count("*").alias("n_held")), allowMissingColumns=True
    )
    met = counted.join(spelled.withColumnRenamed("url", "spelling"), "bare").filter(F.col("first").isNull() | (F.col("first") < place))
    return met.groupBy("request_id", "ts", "item_id", "url").agg(
        (F.sum("n_held") + F.any_value("n_earlier")).alias("n_matches"), F.array_sort(F.collect_set("spelling")).alias("variant_urls")
    )


def author_sats_earned(ledger: DataFrame, current: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Posts and sats of the curator's posts by author of the posted story.

    A post belongs to every author who had a story with its link by then. So only the
    first author of a link can have posts alone, until the second one comes; from then on
    all posts are shared. What came from a time on is read off running sums over a link's
    posts, newest first, at each author's time: posts and authors are never paired.
    """
    zero = F.lit(0).cast("bigint")
    stories = current.select("author", effective_url(F.col("url"), F.col("item_id"), settings).alias("url"), (F.col("created_s") * 1_000_000).alias("us"))
    since = stories.groupBy("url", "author").agg(F.min("us").alias("us"))
    first = since.groupBy("url").agg(F.min(F.struct("us", "author")).alias("first"))
    others = since.join(first, "url").filter(F.col("author") != F.col("first.author"))
    second = others.groupBy("url").agg(F.min("us").alias("second_us"))
    links = first.join(second, "url", "left")

    posts = ledger.filter(F.col("user_name") == settings.relay_user).select("url", F.unix_micros("created_ts").alias("us"), "sats")
    # Questions about a link: how many posts came at or after a time?
    shared = since.join(links, "url").filter(F.col("second_us").isNotNull()).select(
        "url", "author", F.greatest("us", "second_us").alias("us"), F.lit("shared").alias("asks")
    )
    alone = links.select("url", "first.author", "first.us", F.lit("first").alias("asks")).unionByName(
        links.filter(F.col("second_us").isNotNull()).select("url", "first.author", F.col("second_us").alias("us"), F.lit("second").alias("asks"))
    )
    asked = posts.join(since.select("url").distinct(), "url", "left_semi").unionByName(shared.unionByName(alone), allowMissingColumns=True)
    asked = asked.join(posts.select("url").distinct(), "url", "left_semi")
    is_post = F.col("asks").isNull()
    answered = running(
        asked, ["url"], [F.col("us").desc(), F.col("asks").asc_nulls_first()], -F.floor(F.col("us") / (settings.bucket_seconds * 1_000_000)),
        [Running("n", "sum", is_post.cast("bigint")), Running("total", "sum", F.coalesce("sats", zero))],
    ).filter(~is_post)

    def signed(value: str, plus: str, minus: str | None = None) -> Column:
        amount = F.when(F.col("asks") == plus, F.col(value))
        return F.coalesce(F.sum(amount if minus is None else amount.when(F.col("asks") == minus, -F.col(value))), zero)

    names = ["n_posts", "sats", "n_shared", "shared_sats"]
    earned = answered.groupBy("author").agg(
        *[c.alias(n) for n, c in zip(names, [signed("n", "first", "second"), signed("total", "first", "second"), signed("n", "shared"), signed("total", "shared")])]
    ).filter("n_posts + n_shared > 0")
    with_source = answered.filter(F.col("asks") == "first").select((-F.col("n")).alias("n"), (-F.col("total")).alias("sats"))
    without = posts.select(F.lit(1).cast("bigint").alias("n"), "sats").unionByName(with_source).agg(F.sum("n").alias("n_posts"), F.sum("sats").alias("sats"))
    without = without.filter("n_posts > 0").select(F.lit(None).cast("string").alias("author"), "n_posts", "sats", zero.alias("n_shared"), zero.alias("shared_sats"))
    return earned.unionByName(without)
