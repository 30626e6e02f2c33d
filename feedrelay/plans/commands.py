"""From chat messages and reactions to manual and override requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrelay.config import DEFAULTS, Settings


def manual_requests(flat_messages: DataFrame) -> DataFrame:
    """A request per message, not the curator's, whose content links an item."""
    return flat_messages.filter(~F.col("is_own") & F.col("item_ref").isNotNull()).select(
        F.concat(F.lit("manual:"), F.col("channel_id"), F.lit(":"), F.col("message_id")).alias("request_id"),
        "channel_id",
        "message_id",
        "author_id",
        "ts",
        F.col("item_ref").alias("item_id"),
    )


def qualifying_reactions(reactions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Distinct reactions that could force a post: the skip emoji, not the curator's."""
    return reactions.filter(
        (F.col("user_id") != F.lit(settings.curator_id)) & (F.col("emoji") == F.lit(settings.skip_emoji))
    )


def override_targets(qualifying: DataFrame, flat_messages: DataFrame) -> DataFrame:
    """Qualifying reactions joined to their target message (left join).

    Columns: reaction_id, request_id, user_id, ts, channel_id, message_id,
    message_found, report_item (the footer's item id when the target's first
    card is a duplicate report, else null).
    """
    target = flat_messages.select(
        "channel_id",
        "message_id",
        F.lit(True).alias("message_found"),
        F.when(F.col("is_report"), F.col("report_item")).alias("report_item"),
    )
    return qualifying.join(target, ["channel_id", "message_id"], "left").select(
        "reaction_id",
        F.concat(F.lit("override:"), F.col("reaction_id")).alias("request_id"),
        "user_id",
        "ts",
        "channel_id",
        "message_id",
        F.coalesce(F.col("message_found"), F.lit(False)).alias("message_found"),
        "report_item",
    )


def override_requests(targets: DataFrame) -> DataFrame:
    """Forced requests: reactions on a present report whose footer names an item."""
    return targets.filter(F.col("message_found") & F.col("report_item").isNotNull()).select(
        "request_id",
        "reaction_id",
        "user_id",
        "ts",
        F.col("message_id").alias("report_message_id"),
        F.col("report_item").alias("item_id"),
    )


def as_requests(rows: DataFrame, origin: str, skip_dupes: bool) -> DataFrame:
    """Rows with request_id, ts and item_id in the common request shape."""
    return rows.select(
        "request_id", F.lit(origin).alias("origin"), "ts", "item_id", F.lit(skip_dupes).alias("skip_dupes")
    )


def request_rows(manual: DataFrame, overrides: DataFrame) -> DataFrame:
    """Manual and override requests in the common request shape."""
    return as_requests(manual, "manual", False).unionByName(as_requests(overrides, "override", True))
