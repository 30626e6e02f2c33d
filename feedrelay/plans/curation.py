"""From landed rankings to scheduled posting requests.

Per feed and UTC hour the earliest landed ranking is sampled; its first 30
ids are looked up as of the ranking's time; a ranking with any failed lookup
is rejected as a whole; a passed ranking's position 1 becomes a request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrelay.config import DEFAULTS, Settings
from feedrelay.functions.times import utc_format, utc_hour
from feedrelay.operators.asof import asof_join
from feedrelay.sources.snapshots import with_decoded_body

# Version record fields: time, then the tie-break order, then the rest.
VERSION_ORDER = ["fetched_ts", "score", "n_comments", "title", "url", "author"]
VERSION_PAYLOAD = ["created_s", "kids", "type"]
STORY_COLUMNS = ["fetched_ts", "author", "created_s", "n_comments", "score", "title", "url"]

SNAPSHOT_TS_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
HOUR_TEXT = "yyyy-MM-dd HH:mm:ss"


def hourly_sample(feed_snapshots: DataFrame) -> DataFrame:
    """One raw row per feed and UTC hour: the earliest, greatest body on ties."""
    return earliest_in(feed_snapshots, utc_hour(F.col("snapshot_ts")))


def earliest_in(feed_snapshots: DataFrame, period: Column) -> DataFrame:
    """One raw row per feed and ``period`` (as hour_start): the earliest, greatest body on ties.

    ``max`` of (-ts, body) picks the smallest ts and then the greatest body,
    with null lowest; it aggregates partially before the shuffle, so a busy
    feed costs one row per hour per task.
    """
    keyed = feed_snapshots.withColumn("hour_start", period)
    pick = F.max(F.struct((-F.unix_micros("snapshot_ts")).alias("neg_us"), F.col("body"), F.col("snapshot_ts")))
    return keyed.groupBy("feed_id", "hour_start").agg(pick.alias("p")).select(
        "feed_id", "hour_start", F.col("p.snapshot_ts").alias("snapshot_ts"), F.col("p.body").alias("body")
    )


def front_page(ranked: DataFrame, n: int = 30) -> DataFrame:
    """The first ``n`` positions of each ranking (a per-ranking cut, not a global limit)."""
    return ranked.filter(F.col("pos") <= n)


def decoded_sample(sample: DataFrame) -> DataFrame:
    """The sampled rankings with ``valid``, ``reason`` and ``ids`` decoded."""
    return with_decoded_body(sample)


def front_page_lookups(decoded: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Positions 1..n of each decoded sampled ranking, cut before exploding."""
    cut = F.slice(F.col("ids"), 1, settings.front_page_size)
    return decoded.filter("valid").select(
        "feed_id", "hour_start", "snapshot_ts", F.posexplode(cut).alias("pos0", "item_id")
    ).select("feed_id", "hour_start", "snapshot_ts", (F.col("pos0") + 1).cast("int").alias("pos"), "item_id")


def lookup_versions(
    lookups: DataFrame, ts_col: str, versions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attach struct ``version``: the item's story as of ``ts_col`` (null if none)."""
    return asof_join(
        lookups,
        lookup_ts=ts_col,
        versions=versions,
        version_ts="fetched_ts",
        key="item_id",
        version_order=VERSION_ORDER,
        version_payload=["created_s"],
        bucket_seconds=settings.bucket_seconds,
    )


def story_lookup_rows(looked_up: DataFrame) -> DataFrame:
    """Flatten a looked-up front page into the story_lookup columns."""
    return looked_up.select(
        "feed_id",
        "snapshot_ts",
        "pos",
        "item_id",
        F.col("version").isNotNull().alias("found"),
        *[F.col(f"version.{c}").alias(c) for c in STORY_COLUMNS],
    )


def gate(looked_up: DataFrame) -> DataFrame:
    """Per sampled ranking: pass only when every front-page lookup succeeded.

    One grouped pass yields the gate columns and the position-1 story, so the
    curated pick needs no second join. Columns: feed_id, hour_start,
    snapshot_ts, n_positions, passed, n_failed, failed_pos, failed_item_id,
    top (struct of position 1's item_id and version).
    """
    failed = F.col("version").isNull()
    agg = looked_up.groupBy("feed_id", "hour_start", "snapshot_ts").agg(
        F.count(F.lit(1)).cast("int").alias("n_positions"),
        F.sum(failed.cast("int")).cast("int").alias("n_failed"),
        F.min(F.when(failed, F.struct(F.col("pos"), F.col("item_id")))).alias("first_failure"),
        F.max(F.when(F.col("pos") == 1, F.struct(F.col("item_id"), F.col("version")))).alias("top"),
    )
    return agg.select(
        "feed_id",
        "hour_start",
        "snapshot_ts",
        "n_positions",
        (F.col("n_failed") == 0).alias("passed"),
        "n_failed",
        F.col("first_failure.pos").alias("failed_pos"),
        F.col("first_failure.item_id").alias("failed_item_id"),
        "top",
    )


def snapshot_gate_rows(gated: DataFrame) -> DataFrame:
    return gated.select(
        "feed_id", "snapshot_ts", "n_positions", "passed", "n_failed", "failed_pos", "failed_item_id"
    )


def curated(gated: DataFrame) -> DataFrame:
    """Position 1 of every passed ranking, with its looked-up story."""
    return gated.filter("passed").select(
        "feed_id",
        "hour_start",
        "snapshot_ts",
        F.col("top.item_id").alias("item_id"),
        F.col("top.version").alias("version"),
    )


def curate_top_story_rows(picked: DataFrame) -> DataFrame:
    return picked.select(
        "feed_id",
        "snapshot_ts",
        "item_id",
        *[F.col(f"version.{c}").alias(c) for c in ["author", "created_s", "score", "n_comments", "title", "url"]],
    )


def scheduled_request_id(feed_id: Column, snapshot_ts: Column) -> Column:
    return F.concat(F.lit("scheduled:"), feed_id, F.lit(":"), utc_format(snapshot_ts, SNAPSHOT_TS_TEXT))


def scheduled_requests(picked: DataFrame) -> DataFrame:
    """Scheduled requests with their looked-up version already attached.

    feed_id and hour_start ride along so that decisions can be joined back to
    the feed hour they came from.
    """
    return picked.select(
        "feed_id",
        "hour_start",
        scheduled_request_id(F.col("feed_id"), F.col("snapshot_ts")).alias("request_id"),
        F.lit("scheduled").alias("origin"),
        F.col("snapshot_ts").alias("ts"),
        "item_id",
        F.lit(False).alias("skip_dupes"),
        "version",
    )


def hour_key(feed_id: Column, hour_start: Column) -> Column:
    """Key of a feed hour in error cards and the outbox: '<feed_id>|<hour>'."""
    return F.concat(feed_id, F.lit("|"), utc_format(hour_start, HOUR_TEXT))
