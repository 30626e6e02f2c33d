"""Decoding the raw logs into the tables the other jobs read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrelay.config import DEFAULTS, Settings
from feedrelay.functions.links import item_ref
from feedrelay.functions.times import time_bucket
from feedrelay.operators.prefix import Running, running
from feedrelay.sources.schemas import LOOKUP_COLUMNS, STORY_VERSION_COLUMNS
from feedrelay.sources.snapshots import one_body_per_snapshot, with_decoded_body
from feedrelay.sources.stories import with_decoded_story


def decoded_snapshots(feed_snapshots: DataFrame) -> DataFrame:
    """One row per ranking (feed_id, snapshot_ts) with its chosen body decoded.

    Columns: feed_id, snapshot_ts, body, valid, reason, ids.
    """
    return with_decoded_body(one_body_per_snapshot(feed_snapshots))


def explode_ranking(decoded: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per element of each valid ranking: 1-based ``pos`` and ``item_id``."""
    keep = columns or ["feed_id", "snapshot_ts"]
    return decoded.filter("valid").select(*keep, F.posexplode("ids").alias("pos0", "item_id")).select(
        *keep, (F.col("pos0") + 1).cast("int").alias("pos"), "item_id"
    )


def snapshot_ingest(feed_snapshots: DataFrame) -> DataFrame:
    """Ranked positions of every valid landed ranking."""
    return explode_ranking(decoded_snapshots(feed_snapshots))


def decoded_fetches(story_fetches: DataFrame) -> DataFrame:
    """Every fetch row with its decoded story columns, ``valid`` and ``reason``."""
    return with_decoded_story(story_fetches)


def story_versions(story_fetches: DataFrame) -> DataFrame:
    """Valid decoded story versions, identical versions once.

    Rows are dealt out before decoding, the costliest step, so that it doesn't
    depend on the files' layout; finding identical versions then needs no other shuffle.
    """
    dealt = story_fetches.repartition("item_id", "fetched_ts")
    return decoded_fetches(dealt).filter("valid").select(*STORY_VERSION_COLUMNS).distinct()


def versions_to_look_up(story_fetches: DataFrame, wanted: DataFrame) -> DataFrame:
    """The valid versions of the stories whose item_id is in ``wanted``, repeats included.

    Only their bodies are decoded, and only the columns that lookups use are kept.
    """
    fetches = story_fetches.join(wanted.select("item_id").distinct(), "item_id", "left_semi")
    return decoded_fetches(fetches.repartition("item_id", "fetched_ts")).filter("valid").select(*LOOKUP_COLUMNS)


def flatten_messages(chat_messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """What the command jobs look at in each chat message.

    is_own marks the curator's messages; first_title and first_footer come
    from the first card only; item_ref is the content's first item link;
    is_report marks duplicate reports (marker in the first card's title) and
    report_item is the item id of the report's footer.
    """
    first = F.try_element_at(F.col("embeds"), F.lit(1))
    flat = chat_messages.select(
        "message_id",
        "channel_id",
        "author_id",
        "ts",
        (F.col("author_id") == F.lit(settings.curator_id)).alias("is_own"),
        F.coalesce(F.size("embeds"), F.lit(0)).cast("int").alias("n_cards"),
        first["title"].alias("first_title"),
        first["footer"]["text"].alias("first_footer"),
        item_ref(F.col("content"), settings).alias("item_ref"),
    )
    is_report = F.coalesce(F.col("first_title").contains(settings.report_marker), F.lit(False))
    return flat.withColumn("is_report", is_report).withColumn(
        "report_item", F.when(F.col("is_report"), item_ref(F.col("first_footer"), settings))
    )


def distinct_reactions(chat_reactions: DataFrame) -> DataFrame:
    """One row per reaction_id: redeliveries are copies of the same event."""
    return chat_reactions.dropDuplicates(["reaction_id"])


def chat_reaction_ingest(
    chat_reactions: DataFrame, chat_messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Distinct reactions, marked as own, as the skip emoji, and as having a target."""
    targets = chat_messages.select("channel_id", "message_id").distinct().withColumn("target_found", F.lit(True))
    reactions = distinct_reactions(chat_reactions)
    return reactions.join(targets, ["channel_id", "message_id"], "left").select(
        "reaction_id",
        "channel_id",
        "message_id",
        "user_id",
        "ts",
        (F.col("user_id") == F.lit(settings.curator_id)).alias("is_own"),
        (F.col("emoji") == F.lit(settings.skip_emoji)).alias("is_skip"),
        F.coalesce(F.col("target_found"), F.lit(False)).alias("target_found"),
    )


POLL_INGEST_COLUMNS = ["poll_id", "account_id", "ts", "seq", "failed", "flag", "late", "gap_s"]


def poll_ingest(status_polls: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each account's polls in (ts, poll_id) order, marked failed and late."""
    return poll_order(status_polls, settings).select(*POLL_INGEST_COLUMNS)


def poll_order(status_polls: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Polls with seq, failed, flag, late and gap_s, keeping has_new and error.

    seq and gap_s come from a running count and the previous poll's time over
    (ts, poll_id); late compares with the greatest ts among polls of smaller
    poll_id. Both scans are split by time or id bucket so that one account
    with most of the polls does not land in one task.
    """
    flag = F.coalesce(F.col("has_new"), F.lit(False))
    base = status_polls.select("poll_id", "account_id", "ts", "has_new", "error")
    by_time = running(
        base,
        keys=["account_id"],
        order=[F.col("ts"), F.col("poll_id")],
        bucket=time_bucket(F.col("ts"), settings.bucket_seconds),
        specs=[
            Running("n_before", "sum", F.lit(1)),
            Running("prev", "max", F.struct(F.col("ts"), F.col("poll_id"))),
        ],
    )
    by_arrival = running(
        by_time,
        keys=["account_id"],
        order=[F.col("poll_id")],
        bucket=F.floor(F.col("poll_id") / F.lit(settings.bucket_seconds)),
        specs=[Running("max_ts_before", "max", F.col("ts"))],
    )
    return by_arrival.select(
        "poll_id",
        "account_id",
        "ts",
        "has_new",
        "error",
        (F.col("n_before") + 1).cast("bigint").alias("seq"),
        F.col("error").isNotNull().alias("failed"),
        flag.alias("flag"),
        F.coalesce(F.col("max_ts_before") > F.col("ts"), F.lit(False)).alias("late"),
        seconds_between(F.col("prev.ts"), F.col("ts")).alias("gap_s"),
    )


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    us = F.unix_micros(later) - F.unix_micros(earlier)
    return ((us - F.pmod(us, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")
