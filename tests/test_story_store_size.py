"""How the story store spreads a bucket that grows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from feedrelay.sinks import story_store


def test_a_bucket_with_many_stored_versions_is_merged_in_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(story_store, "FILE_ROWS", 10)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up fetches of one story.
    fetches = [(7, start + dt.timedelta(hours=k), json.dumps({"id": 7, "score": k, "title": "a"})) for k in range(80)]
    store = story_store.StoryStore(spark, str(tmp_path), buckets=1)
    for some in (fetches[:79], fetches[78:]):
        store.merge(spark.createDataFrame(some, "item_id bigint, fetched_ts timestamp, body string"))
    versions = store.versions()
    assert sorted(r.score for r in versions.collect()) == list(range(80))
    assert versions.select(F.input_file_name()).distinct().count() >= 4


def test_a_task_holds_a_small_part_of_a_bucket(spark, tmp_path):
    n, start = F.col("id"), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up fetches of one story, one for each minute.
    fetches = spark.range(60_000).select(
        F.lit(7).cast("bigint").alias("item_id"), (F.lit(start) + F.make_dt_interval(mins=n)).alias("fetched_ts"), F.format_string('{"id":7,"score":%d}', n).alias("body")
    )
    store = story_store.StoryStore(spark, str(tmp_path), buckets=1)
    store.merge(fetches)
    files = store.versions().groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in files) == 60_000 and max(r["count"] for r in files) < 50_000
