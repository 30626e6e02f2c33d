"""Replaying the hourly curation over history, one UTC day at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrelay.config import DEFAULTS, Settings
from feedrelay.functions.times import utc_day
from feedrelay.plans import publishing, views
from feedrelay.plans.frames import Frames
from feedrelay.plans.service import Service
from feedrelay.sinks.materialize import folder_exists, materialize
from feedrelay.sources import schemas
from feedrelay.sources.tables import Tables

DAY_TEXT = "%Y-%m-%d"


def _finished_days(spark, out_dir: str) -> set[dt.date]:
    marks = f"{out_dir}/finished"
    if not folder_exists(spark, marks):
        return set()
    return {r["day"] for r in spark.read.parquet(marks).select("day").distinct().collect()}


def snapshot_days(tables: Tables) -> tuple[dt.date, dt.date]:
    """First and last UTC day of snapshot_ts (one two-value aggregate)."""
    r = tables.feed_snapshots().agg(
        F.min(utc_day(F.col("snapshot_ts"))).alias("lo"), F.max(utc_day(F.col("snapshot_ts"))).alias("hi")
    ).first()
    return r["lo"], r["hi"]


def backfill(
    tables: Tables,
    out_dir: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Decide each day's scheduled requests against the ledger plus the posts of
    earlier days, writing every day as its own partition.

    A day's rows, its posts and its finished mark are written in that order,
    each replacing an earlier attempt; a rerun skips to the first day without
    a mark and redoes every day from there, so stopping after any day and
    restarting gives the same final rows. Days before ``first_day`` are decided
    too, as their posts count; only the asked range is returned.
    """
    spark = tables.spark
    lo, hi = snapshot_days(tables)
    first_day, last_day = first_day or lo, last_day or hi
    days = [lo + dt.timedelta(days=i) for i in range((last_day - lo).days + 1)]
    finished = _finished_days(spark, out_dir)
    start = next((i for i, d in enumerate(days) if d not in finished), len(days))
    if start == len(days):
        return read_backfill(spark, out_dir, first_day, last_day)
    begin = dt.datetime.combine(days[start], dt.time(), tzinfo=dt.timezone.utc)
    end = dt.datetime.combine(last_day, dt.time(), tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    ahead = tables.feed_snapshots().filter((F.col("snapshot_ts") >= F.lit(begin)) & (F.col("snapshot_ts") < F.lit(end)))
    whole = Service(Frames(feed_snapshots_df=ahead, story_fetches_df=tables.story_fetches()), settings)
    sample = materialize(whole.decoded_sample.withColumn("day", utc_day(F.col("hour_start"))), "sampled_days")
    for day in days[start:]:
        ledger = tables.posted_links()
        if folder_exists(spark, f"{out_dir}/posts"):
            earlier = spark.read.schema(_POSTS_WITH_DAY).parquet(f"{out_dir}/posts").filter(F.col("day") < F.lit(day))
            ledger = ledger.unionByName(earlier.drop("day"))
        svc = Service(Frames(posted_links_df=ledger), settings)
        # Rankings are looked up once for all days; a day only decides its own.
        svc.__dict__["decoded_sample"] = sample.filter(F.col("day") == F.lit(day)).drop("day")
        svc.__dict__["front_looked_up"] = whole.front_looked_up.filter(utc_day(F.col("hour_start")) == F.lit(day))
        rows = views.scheduled_curation(svc).withColumn("day", F.lit(day))
        rows.write.mode("overwrite").parquet(f"{out_dir}/rows/day={day.strftime(DAY_TEXT)}")
        posts = publishing.new_ledger_rows(svc.decided_scheduled, settings)
        posts.write.mode("overwrite").parquet(f"{out_dir}/posts/day={day.strftime(DAY_TEXT)}")
        spark.createDataFrame([(day,)], "day date").write.mode("overwrite").parquet(
            f"{out_dir}/finished/day={day.strftime(DAY_TEXT)}"
        )
    return read_backfill(spark, out_dir, first_day, last_day)


_POSTS_WITH_DAY = T.StructType(schemas.POSTED_LINKS.fields + [T.StructField("day", T.DateType())])
BACKFILL_COLUMNS = [
    "day", "feed_id", "hour_start", "snapshot_ts", "outcome", "stage", "item_id", "url", "title", "post_id", "n_matches",
]


def read_backfill(spark, out_dir: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    rows = spark.read.option("basePath", f"{out_dir}/rows").parquet(f"{out_dir}/rows").drop("day")
    return rows.withColumn("day", utc_day(F.col("hour_start"))).filter(
        (F.col("day") >= F.lit(first_day)) & (F.col("day") <= F.lit(last_day))
    ).select(*BACKFILL_COLUMNS)
