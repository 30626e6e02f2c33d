"""Declared schemas of the raw tables; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

CARD_FIELD = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("inline", T.BooleanType()),
    ]
)

CARD = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("color", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField(
            "footer",
            T.StructType([T.StructField("text", T.StringType()), T.StructField("icon_url", T.StringType())]),
        ),
        T.StructField("fields", T.ArrayType(CARD_FIELD)),
    ]
)

FEED_SNAPSHOTS = T.StructType(
    [
        T.StructField("feed_id", T.StringType()),
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

STORY_FETCHES = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("fetched_ts", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

POSTED_LINKS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("created_ts", T.TimestampType()),
        T.StructField("sats", T.LongType()),
        T.StructField("n_comments", T.LongType()),
        T.StructField("request_id", T.StringType()),
    ]
)

CHAT_MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("content", T.StringType()),
        T.StructField("embeds", T.ArrayType(CARD)),
    ]
)

CHAT_REACTIONS = T.StructType(
    [
        T.StructField("reaction_id", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("emoji", T.StringType()),
    ]
)

STATUS_POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("has_new", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)

RAW = {
    "feed_snapshots": FEED_SNAPSHOTS,
    "story_fetches": STORY_FETCHES,
    "posted_links": POSTED_LINKS,
    "chat_messages": CHAT_MESSAGES,
    "chat_reactions": CHAT_REACTIONS,
    "status_polls": STATUS_POLLS,
}

# Decoded story version, as the story jobs return it.
STORY_VERSION_TYPES = (
    "item_id bigint, fetched_ts timestamp, author string, created_s bigint, n_comments bigint, "
    "kids array<bigint>, score bigint, title string, url string, type string"
)
LOOKUP_COLUMNS = ["item_id", "fetched_ts", "author", "created_s", "n_comments", "score", "title", "url"]
STORY_VERSION_COLUMNS = [
    "item_id",
    "fetched_ts",
    "author",
    "created_s",
    "n_comments",
    "kids",
    "score",
    "title",
    "url",
    "type",
]
