"""Landed bodies that do not decode, kept with a reason for inspection and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrelay.sources.snapshots import with_decoded_body
from feedrelay.sources.stories import with_decoded_story

CONTENT = ["source", "ref", "ts", "body"]
QUARANTINE_COLUMNS = [*CONTENT, "n_copies", "reason"]


def _copies(rows: DataFrame) -> DataFrame:
    """Each distinct row once, with how often it is stored; this also deals the rows out evenly for decoding."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("n_copies"))


def story_fetch_copies(fetches: DataFrame) -> DataFrame:
    """Distinct fetches with their decoded story, ``valid`` and the quarantine columns; valid ones come without their body."""
    decoded = with_decoded_story(_copies(fetches.select("item_id", "fetched_ts", "body")))
    return decoded.withColumns({
        "source": F.lit("story_fetches"), "ref": F.col("item_id").cast("string"), "ts": F.col("fetched_ts"), "body": F.when(~F.col("valid"), F.col("body")),
    })


def snapshot_copies(snapshots: DataFrame) -> DataFrame:
    """Distinct rankings with their decoded ids, ``valid`` and the quarantine columns."""
    decoded = with_decoded_body(_copies(snapshots.select("feed_id", "snapshot_ts", "body")))
    return decoded.withColumns({"source": F.lit("feed_snapshots"), "ref": F.col("feed_id"), "ts": F.col("snapshot_ts")})


def quarantined(copies: DataFrame) -> DataFrame:
    return copies.where(~F.col("valid")).select(*QUARANTINE_COLUMNS)


def merge_quarantine(held: DataFrame | None, found: DataFrame) -> DataFrame:
    """Held and found rows by content. A null body and an empty one are different; a row found again keeps its larger count."""
    both = found if held is None else held.unionByName(found)
    return both.groupBy(*CONTENT).agg(F.max("n_copies").alias("n_copies"), F.min("reason").alias("reason"))
