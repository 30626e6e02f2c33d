"""Reports that stand for a loop over the whole history, against that loop. All rows are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from feedrelay.operators.choice import choose_in_turn
from feedrelay.plans import jobs
from feedrelay.plans.ledger import author_sats_earned, missed_duplicates

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("seed", range(3))
def test_choices_equal_a_loop(spark, seed):
    choice = random.Random(seed)
    options = [(turn, place, choice.choice([None, *"abcdefghijklmnopqrst"[: 5 + 5 * seed]])) for turn in range(40) for place in range(1, choice.randrange(1, 9))]
    taken, expected = set(), set()
    for turn in range(40):
        for _, place, option in sorted(o[:2] + (o[2],) for o in options if o[0] == turn and o[2] is not None):
            if option not in taken:
                taken.add(option)
                expected.add((turn, place, option))
                break
    found = choose_in_turn(spark.createDataFrame(options, "turn int, place int, option string")).select("turn", "place", "option")
    assert {tuple(r) for r in found.collect()} == expected


def test_fallback_keeps_its_laws(spark, data_root):
    rows = jobs.fallback_curation_replay(spark, f"{data_root}/sf0.01").collect()
    urls = [r["url"] for r in rows if r["url"]]
    top = {(r["feed_id"], r["snapshot_ts"]): r["outcome"] for r in jobs.scheduled_curation(spark, f"{data_root}/sf0.01").collect() if r["outcome"] in ("posted", "duplicate")}
    assert len(urls) == len(set(urls)) > 0
    assert {(r["feed_id"], r["snapshot_ts"]): r["top_outcome"] for r in rows} == top
    assert all(r["top_outcome"] == "posted" for r in rows if r["pos"] == 1)
    # The same loop over the looked-up front pages.
    free = {r["url"] for r in spark.read.parquet(f"{data_root}/sf0.01/posted_links.parquet").collect()}
    pages = {}
    for r in jobs.story_lookup(spark, f"{data_root}/sf0.01").collect():
        pages.setdefault((r["feed_id"], r["snapshot_ts"]), []).append((r["pos"], r["item_id"], r["url"] or f"https://news.feedsite.example/item?id={r['item_id']}"))
    expected = {}
    for key in sorted(top, key=lambda k: (k[1], k[0])):
        best = next((p for p in sorted(pages[key]) if p[2] not in free), (None, None, None))
        free.add(best[2])
        expected[key] = best
    assert {(r["feed_id"], r["snapshot_ts"]): (r["pos"], r["item_id"], r["url"]) for r in rows} == expected


def bare(url: str) -> str:
    url = "".join(c.lower() if "A" <= c <= "Z" else c for c in url.strip(" "))
    for scheme in ("http://", "https://"):
        if url.startswith(scheme):
            url = url[len(scheme) :]
            break
    return url.rstrip("/")


def test_missed_duplicates_equal_a_loop(spark):
    choice = random.Random(5)
    spellings = [a + b + c for a in ("", "http://", "https://", " ") for b in ("a.example/x", "A.example/x", "b.example/?q") for c in ("", "/", "// ")]
    spellings += ["http://http://b.example/?q", "///", "https://", "\tc", "c"]
    held = [(choice.choice([*spellings, None]),) for _ in range(8)]
    requests, urls = [], {u for (u,) in held}
    for i in range(60):
        url, forced = choice.choice(spellings), choice.random() < 0.2
        outcome = "posted" if forced or url not in urls else "duplicate"
        urls |= {url} if outcome == "posted" else set()
        requests.append((f"r{i:02d}", T0 + dt.timedelta(hours=i // 3), i, url, forced, outcome))
    expected = set()
    for i, (request, _, item, url, forced, outcome) in enumerate(requests):
        earlier = [u for (u,) in held] + [r[3] for r in requests[:i] if r[5] == "posted"]
        met = [u for u in earlier if u is not None and bare(u) and bare(u) == bare(url)]
        if outcome == "posted" and not forced and met:
            expected.add((request, item, url, len(met), tuple(sorted(set(met)))))
            assert url not in met
    choice.shuffle(requests)
    decided = spark.createDataFrame(requests, "request_id string, ts timestamp, item_id int, url string, skip_dupes boolean, outcome string")
    found = missed_duplicates(decided, spark.createDataFrame(held, "url string")).collect()
    assert len(expected) > 10
    assert {(r["request_id"], r["item_id"], r["url"], r["n_matches"], tuple(r["variant_urls"])) for r in found} == expected


def test_author_earnings_equal_a_loop(spark):
    choice, start = random.Random(6), int(T0.timestamp())
    stories = [(i, choice.choice(["ann", "Ann", "bo", "", "cy"]), choice.choice(["u1", "u2", "u3", "u4", ""]), start + 3600 * choice.randrange(12)) for i in range(40)]
    posts = [
        (choice.choice(["relaybot"] * 4 + ["else"]), choice.choice(["u1", "u2", "u3", "u5", None, "https://news.feedsite.example/item?id=7"]),
         T0 + dt.timedelta(minutes=30 * choice.randrange(30)), choice.randrange(100))
        for _ in range(80)
    ]
    earned = {}
    for user, url, ts, sats in posts:
        if user != "relaybot":
            continue
        authors = {a for i, a, u, s in stories if (u or f"https://news.feedsite.example/item?id={i}") == url and s <= ts.timestamp()}
        for author in authors or {None}:
            row = earned.setdefault(author, [0, 0, 0, 0])
            at = 2 if len(authors) > 1 else 0
            row[at] += 1
            row[at + 1] += sats
    found = author_sats_earned(
        spark.createDataFrame(posts, "user_name string, url string, created_ts timestamp, sats bigint"),
        spark.createDataFrame(stories, "item_id bigint, author string, url string, created_s bigint"),
    )
    assert {r[0]: list(r[1:]) for r in found.collect()} == earned
    assert found.count() == len(earned)
    assert found.where(F.col("author").isNull() & (F.col("n_shared") > 0)).count() == 0
