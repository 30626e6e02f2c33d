"""Reports on how stories, authors, chat users and categories fare in the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrelay.config import DEFAULTS, Settings
from feedrelay.functions.ids import origin_of
from feedrelay.functions.times import time_bucket, utc_day
from feedrelay.operators.prefix import Running, running
from feedrelay.plans.ingest import seconds_between


def front_page_stints(decoded: DataFrame, front: DataFrame, chosen: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each stretch of a feed's consecutive rankings that have a story on the front page.

    Rankings are numbered within their feed, and a story's rankings within feed and story.
    The two numbers differ by the same amount all through one stretch, and by another in the next.
    """
    bucket = time_bucket(F.col("snapshot_ts"), settings.bucket_seconds)
    count, order = [Running("n", "sum", F.lit(1).cast("bigint"))], [F.col("snapshot_ts")]
    rankings = running(decoded.filter("valid and size(ids) > 0").select("feed_id", "snapshot_ts"), ["feed_id"], order, bucket, count)
    rankings = rankings.withColumnRenamed("n", "place")
    ranks = front.groupBy("feed_id", "snapshot_ts", "item_id").agg(F.min("pos").alias("pos")).join(rankings, ["feed_id", "snapshot_ts"])
    seen = running(ranks, ["feed_id", "item_id"], order, bucket, count).withColumn("stint", F.col("place") - F.col("n"))
    picks = chosen.select("feed_id", "snapshot_ts", "item_id", F.col("snapshot_ts").alias("curated_ts"))
    stints = seen.join(picks, ["feed_id", "snapshot_ts", "item_id"], "left").groupBy("feed_id", "item_id", "stint").agg(
        F.min(F.struct("snapshot_ts", "pos")).alias("first"), F.max(F.struct("snapshot_ts", "pos", "place")).alias("last"),
        F.count("*").alias("n_snapshots"), F.min("curated_ts").alias("curated_ts"),
    ).withColumn("place", F.col("last.place") + 1)
    after = rankings.select("feed_id", "place", F.col("snapshot_ts").alias("left_ts"))
    return stints.join(after, ["feed_id", "place"], "left").select(
        "feed_id", "item_id", F.col("first.snapshot_ts").alias("start_ts"), F.col("last.snapshot_ts").alias("end_ts"),
        F.col("first.pos").alias("entry_pos"), F.col("last.pos").alias("exit_pos"), "n_snapshots", "left_ts", "curated_ts",
        seconds_between(F.col("first.snapshot_ts"), F.col("curated_ts")).alias("curated_after_s"),
    )


def author_request_summary(decided: DataFrame, current: DataFrame) -> DataFrame:
    """Per author, how many stories were requested and how these requests ended."""

    def stories(outcome: str):
        return F.countDistinct(F.when(F.col("outcome") == outcome, F.col("item_id"))).alias(f"n_{outcome}")

    ordinary = ~F.col("skip_dupes") & (F.col("outcome") != "error")
    rows = decided.select("item_id", "outcome", "skip_dupes").join(current.select("item_id", "author"), "item_id", "left")
    return rows.groupBy("author").agg(
        F.count("*").alias("n_requests"), F.countDistinct("item_id").alias("n_stories"), *map(stories, ["posted", "duplicate", "error"]),
        F.coalesce(F.bool_and(F.when(ordinary, F.col("outcome") == "duplicate")), F.lit(False)).alias("always_published"),
    )


def report_response_times(messages: DataFrame, skips: DataFrame, forced: DataFrame) -> DataFrame:
    """Per duplicate report, the first reaction that could force its post, and whether any did.

    skips: distinct reactions with the skip emoji, not the curator's; forced: outcomes of those that became requests.
    """
    posted = forced.filter(F.col("outcome") == "posted").select("reaction_id", F.lit(True).alias("posted"))
    first = skips.join(posted, "reaction_id", "left").groupBy("channel_id", "message_id").agg(
        F.min("ts").alias("first_skip_ts"), F.coalesce(F.bool_or("posted"), F.lit(False)).alias("forced_post")
    )
    reports = messages.filter("is_report").select("message_id", "channel_id", F.col("ts").alias("report_ts"))
    return reports.join(first, ["channel_id", "message_id"], "left").select(
        "message_id", "channel_id", "report_ts", "first_skip_ts",
        seconds_between(F.col("report_ts"), F.col("first_skip_ts")).alias("response_s"), F.coalesce("forced_post", F.lit(False)).alias("forced_post"),
    )


def ledger_category_trend(ledger: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Posts by day, category and origin of the request, with the curator's share of the day's posts in the category."""
    counts = ledger.groupBy(utc_day(F.col("created_ts")).alias("day"), "category", origin_of(F.col("request_id")).alias("origin")).agg(
        F.count("*").alias("n_posts"), F.count_if(F.col("user_name") == settings.relay_user).alias("own")
    )
    whole = Window.partitionBy("day", "category")  # a row for each origin
    return counts.withColumn("category_posts", F.sum("n_posts").over(whole)).select(
        "day", "category", "origin", "n_posts", "category_posts", (F.sum("own").over(whole) / F.col("category_posts")).alias("curator_share")
    )


def ignored_story_links(chat_messages: DataFrame, requested: DataFrame, decided: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Stories that messages link in any spelling but don't request, and whether the service never handled them.

    requested: message_id and item_id of the messages' own requests.
    """
    found = F.regexp_extract_all("content", F.lit(settings.mention_pattern), 1)
    ids = F.array_distinct(F.transform(found, lambda digits: digits.try_cast("bigint")))
    mentions = chat_messages.filter(F.col("author_id") != settings.curator_id).select(
        "message_id", "channel_id", "author_id", "ts", F.explode(ids).alias("item_id")
    ).filter(F.col("item_id").isNotNull())
    handled = decided.filter(F.col("outcome").isin("posted", "duplicate")).select("item_id").distinct().withColumn("handled", F.lit(True))
    return mentions.join(requested.select("message_id", "item_id"), ["message_id", "item_id"], "left_anti").join(handled, "item_id", "left").select(
        "message_id", "channel_id", "author_id", "ts", "item_id", F.col("handled").isNull().alias("is_open")
    )
