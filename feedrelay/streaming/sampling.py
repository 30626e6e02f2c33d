"""Hourly sampling of the landed ranking stream, on event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrelay.sinks.materialize import folder_exists
from feedrelay.sources.tables import Tables
from feedrelay.streaming.runtime import StreamRun, run_available_now


def _pick():
    return F.max(F.struct((-F.unix_micros("snapshot_ts")).alias("k"), F.col("body"), F.col("snapshot_ts")))


def _rows(df: DataFrame, window_col: str, pick_col: str) -> DataFrame:
    return df.select(
        "feed_id",
        F.col(f"{window_col}.start").alias("hour_start"),
        F.col(f"{pick_col}.snapshot_ts").alias("snapshot_ts"),
        F.col(f"{pick_col}.body").alias("body"),
    )


def hourly_sampling(
    tables: Tables,
    run: StreamRun,
    lateness: str = "10 minutes",
    ended: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Earliest landed ranking per feed and UTC hour, emitted once per hour.

    A watermark of ``lateness`` on snapshot_ts closes each hour; append mode
    emits an hour once, after the watermark passes its end, and rows behind
    the watermark are dropped. ``ended`` says that the input is complete: the
    hours still open are then emitted from the query's checkpointed state. An
    hour emitted so stays as it is, whatever arrives later.
    """
    src = tables.stream("feed_snapshots", max_files_per_trigger)
    hourly = src.withWatermark("snapshot_ts", lateness).groupBy("feed_id", F.window("snapshot_ts", "1 hour")).agg(
        _pick().alias("p")
    )
    emitted = run.out("emitted")
    writer = _rows(hourly, "window", "p").writeStream.format("parquet").outputMode("append").option("path", emitted)
    run_available_now(writer, run.checkpoint("sampling"))
    spark = tables.spark
    result, closed = spark.read.parquet(emitted), run.out("closed_at_end")
    if ended:
        state = spark.read.format("statestore").load(run.checkpoint("sampling"))
        still_open = state.select(
            F.col("key.feed_id").alias("feed_id"), F.col("key.window").alias("w"), F.col("value.max").alias("p")
        )
        known = result.select("feed_id", "hour_start")
        if folder_exists(spark, closed):
            known = known.unionByName(spark.read.parquet(closed).select("feed_id", "hour_start"))
        _rows(still_open, "w", "p").join(known, ["feed_id", "hour_start"], "left_anti").write.mode("append").parquet(closed)
    if not folder_exists(spark, closed):
        return result
    at_end = spark.read.parquet(closed)
    later = result.join(at_end.select("feed_id", "hour_start"), ["feed_id", "hour_start"], "left_anti")
    return later.unionByName(at_end)
