"""Compacting the story archive: what stays, and that the versions are shuffled once."""

from __future__ import annotations

import datetime as dt
import random

from feedrelay.plans.reports import story_fetch_compaction
from feedrelay.sources.schemas import STORY_VERSION_COLUMNS, STORY_VERSION_TYPES


def test_changes_are_found_within_and_across_hours_in_one_shuffle_of_the_versions(spark):
    rng, start = random.Random(5), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for item in range(1, 9):  # made-up stories whose score and kids change now and then; some versions are repeated
        minute, score, kids = 0, 1, [3]
        for _ in range(60):
            minute += rng.choice([1, 7, 20, 150])
            score, kids = score + (rng.random() < 0.3), kids if rng.random() < 0.8 else [*kids, minute]
            values = dict(item_id=item, fetched_ts=start + dt.timedelta(minutes=minute), author="a", created_s=5, n_comments=0, kids=kids, score=score, title="t", url="", type="story")
            rows += [tuple(values[c] for c in STORY_VERSION_COLUMNS)] * rng.choice([1, 1, 2])
    at = {c: i for i, c in enumerate(STORY_VERSION_COLUMNS)}
    expected, before = set(), {}
    for row in rows:
        now = (row[at["score"]], row[at["kids"]])
        if before.get(row[at["item_id"]]) != now:
            expected.add((row[at["item_id"]], row[at["fetched_ts"]].timestamp(), now[0], tuple(now[1])))
        before[row[at["item_id"]]] = now
    rng.shuffle(rows)
    kept = story_fetch_compaction(spark.createDataFrame(rows, STORY_VERSION_TYPES))
    found = [(r.item_id, r.fetched_ts.timestamp(), r.score, tuple(r.kids)) for r in kept.collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert "ReusedExchange" in kept._jdf.queryExecution().toString()
