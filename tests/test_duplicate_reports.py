"""Duplicate reports of a URL that has many reports and many posts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from feedrelay.plans import cards, publishing

URL = "https://popular.example/story"
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def popular(spark):
    """300 reports of one URL after 40 posts in the ledger, and a forced post after every third report; all made up for the test."""
    ledger = spark.range(40).select(
        F.col("id").alias("post_id"), F.lit(URL).alias("url"), F.lit("t").alias("title"), F.lit("u").alias("user_name"),
        F.lit(T0).alias("created_ts"), F.lit(5).cast("bigint").alias("sats"), F.lit(0).cast("bigint").alias("n_comments"),
    )
    n, forced = F.col("id"), F.col("id") % 4 == 3
    decided = spark.range(400).select(
        F.format_string("r%03d", n).alias("request_id"), F.when(forced, "override").otherwise("manual").alias("origin"),
        (F.lit(T0) + F.make_dt_interval(hours=n.cast("int") + 1)).alias("ts"), n.alias("item_id"), F.lit(URL).alias("url"), F.lit("t").alias("title"),
        F.when(forced, "posted").otherwise("duplicate").alias("outcome"), (1000 + n).alias("post_id"), F.floor(n / 4).cast("bigint").alias("earlier_posts"),
    )
    return decided, ledger


@pytest.mark.parametrize("build", [publishing.duplicate_matches, publishing.duplicate_lists, cards.duplicate_cards])
def test_reports_of_one_url_are_made_in_several_tasks(popular, build):
    assert build(*popular).select(F.spark_partition_id()).distinct().count() > 3


def test_every_report_has_all_earlier_posts_in_order(popular):
    expected = {f"r{n:03d}": [*range(40), *(1003 + 4 * k for k in range(n // 4))] for n in range(400) if n % 4 != 3}
    lists = publishing.duplicate_lists(*popular).collect()
    assert {r.request_id: [d.post_id for d in r.dupes] for r in lists} == expected
    matches = publishing.duplicate_matches(*popular).groupBy("request_id").agg(F.sort_array(F.collect_list("post_id")).alias("ids"), F.count_if("from_ledger").alias("n"))
    assert {r.request_id: (r.ids, r.n) for r in matches.collect()} == {k: (ids, 40) for k, ids in expected.items()}
    reports = {r.request_id: r for r in cards.duplicate_cards(*popular).collect()}
    assert {k: [f.value.rpartition("/")[2] for f in r.fields if f.name == "Id"] for k, r in reports.items()} == {k: [str(i) for i in ids] for k, ids in expected.items()}
    last = reports["r398"]
    assert last.title == f"139 dupe(s) found for {URL}:" and [f.name for f in last.fields[:7]] == ["Title", "Id", "Url", "User", "Created", "Sats", "Comments"]
    assert [last.fields[4].value, last.fields[-3].value] == ["2 weeks ago", "3 hours ago"]


def test_reports_that_follow_each_other_share_a_list(popular):
    decided, ledger = popular
    rows = publishing.reported_duplicates(decided, ledger, F.struct("first_s", "last_s")).select(F.unix_seconds("ts").alias("s"), F.col("matches")[0].alias("group")).collect()
    groups = sorted({tuple(r.group) for r in rows})
    assert len(groups) > 3 and all(before[1] < after[0] for before, after in zip(groups, groups[1:]))
    assert all(r.group.first_s <= r.s <= r.group.last_s for r in rows)
