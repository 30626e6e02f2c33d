"""Jobs over a few hours of a made-up service, with every expected row worked out by hand."""

import datetime as dt
import hashlib
import json

import pytest

from feedrelay.plans import jobs
from feedrelay.sources import schemas

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SITE = "https://news.feedsite.example/item?id="
CURATOR, SKIP = "1117400261459046400", "⏭️"


def at(clock: str, days: int = 0) -> dt.datetime:
    hours, minutes, *seconds = map(int, clock.split(":"))
    return DAY + dt.timedelta(days=days, hours=hours, minutes=minutes, seconds=sum(seconds))


def story(item: int, **values) -> str:
    return json.dumps({"id": item, "time": int(at("00:00").timestamp()) - 7200, "type": "story"} | values)


def post_id(request: str) -> int:
    return int(hashlib.md5(request.encode()).hexdigest()[:15], 16)


def card(title: str, footer: str | None) -> tuple:
    return (title, None, None, 1, None, footer and (footer, None), [])


A0, A1, A6, B0 = (f"scheduled:{feed}:2026-03-02 {clock}:00.000000" for feed, clock in [("A", "00:05"), ("A", "01:05"), ("A", "06:00"), ("B", "00:10")])
FIRST = dict(by="ann", score=10, descendants=3, title="  First story", url="https://x.example/1")
ROWS = {
    "feed_snapshots": [
        ("A", at("00:05"), "[1,2]"), ("A", at("00:20"), "[2,1]"), ("A", at("00:20"), "[2,1]"), ("A", at("01:05"), "[2,1]"), ("A", at("02:10"), "[3,1]"),
        ("A", at("03:00"), "oops"), ("A", at("04:00"), "[]"), ("A", at("06:00"), "[1]"), ("B", at("00:10"), "[1]"),
    ],
    "story_fetches": [
        (1, at("23:00", -1), story(1, **FIRST)), (1, at("05:00"), story(1, **FIRST | {"title": "Edited", "score": 20})),
        (2, at("23:00", -1), story(2, by="bo", title="Second")), (3, at("03:00"), story(3, by="cy", title="Third", url="https://x.example/3")), (4, at("23:00", -1), "{}"),
    ],
    "posted_links": [
        (103, SITE + "2", "Second", "tech", "zed", at("12:00", -1), 2, 0, None), (102, None, "Talk", "tech", "relaybot", at("12:00", -2), 7, 1, "manual:c:m0"),
        (104, "https://x.example/o", "Other", "music", "zed", at("10:00"), 0, 0, None), (105, "https://x.example/o", "Other", "tech", "relaybot", at("12:00", -2), 0, 0, "manual:c:m00"),
    ],
    "chat_messages": [
        ("m1", "c", "u1", at("00:30"), f"see {SITE}1 and {SITE}4", []), ("m2", "c", "u2", at("00:40"), f"{SITE}2", []), ("m3", "c", "u1", at("00:50"), f"{SITE}5", []),
        ("m4", "c", CURATOR, at("00:31"), "", [card("1 dupe(s) found for https://x.example/1:", SITE + "1")]),
        ("m5", "c", "u3", at("01:00"), "NEWS.feedsite.example/item?p=2&id=3, news.feedsite.example/item?id=99999999999999999999", []),
        ("m6", "c", "u3", at("01:01"), "quoting", [card("2 dupe(s) found for x:", None)]), ("m7", "c", CURATOR, at("01:02"), f"{SITE}3", []),
    ],
    "chat_reactions": [
        ("r1", "c", "m4", "u1", at("00:35"), SKIP), ("r1", "c", "m4", "u1", at("00:35"), SKIP), ("r2", "c", "m9", "u2", at("00:45"), SKIP),
        ("r3", "c", "m4", CURATOR, at("00:32"), SKIP), ("r4", "c", "m4", "u2", at("00:33"), "+"), ("r5", "c", "m6", "u2", at("01:00"), SKIP),
    ],
    "status_polls": [
        (1, "acc", at("00:01"), False, None), (2, "acc", at("00:02"), True, None), (3, "acc", at("00:03"), None, "boom"), (4, "acc", at("00:03:30"), True, None),
        (5, "acc", at("00:02:30"), True, None), (6, "acc", at("00:01", 1), False, None),
    ],
}
T1, T2 = "https://x.example/1", SITE + "2"

EXPECTED = {
    "publish_all_origins": ("request_id, outcome, url, title, n_matches", {
        (A0, "posted", T1, "  First story", None), (B0, "duplicate", T1, "  First story", 1), ("manual:c:m1", "duplicate", T1, "  First story", 1),
        ("override:r1", "posted", T1, "  First story", None), ("manual:c:m2", "duplicate", T2, "Second", 1), ("manual:c:m3", "error", None, None, None),
        (A1, "duplicate", T2, "Second", 1), (A6, "duplicate", T1, "Edited", 2),
    }),
    "first_per_url": ("request_id, url, url_rank, forced_before", {
        (A0, T1, 1, False), (B0, T1, 2, False), ("manual:c:m1", T1, 3, False), ("override:r1", T1, 4, False), (A6, T1, 5, True), ("manual:c:m2", T2, 1, False), (A1, T2, 2, False),
    }),
    "drop_published": ("request_id, ledger_matches", {(A0, 0), (B0, 0), ("manual:c:m1", 0), ("override:r1", 0), (A6, 0)}),
    "duplicate_override": ("reaction_id, item_id, outcome, stage, post_id", {("r1", 1, "posted", None, post_id("override:r1")), ("r2", None, "error", "message", None)}),
    "override_audit": ("message_id, report_item, n_reactions, n_skip, n_own, n_override_posted", {("m4", 1, 3, 1, 1, 1), ("m6", None, 1, 1, 0, 0)}),
    "duplicate_report_response_time": ("message_id, response_s, forced_post", {("m4", 240, True), ("m6", -60, False)}),
    "chat_user_activity": ("user_id, n_manual, n_manual_posted, n_manual_duplicate, n_manual_error, n_override, n_override_posted", {("u1", 2, 0, 1, 1, 1, 1), ("u2", 1, 0, 1, 0, 1, 0)}),
    "ignored_story_links": ("message_id, item_id, is_open", {("m1", 4, True), ("m5", 3, True)}),
    "curate_top_story": ("feed_id, snapshot_ts, item_id, title, url", {
        ("A", at("00:05"), 1, "  First story", T1), ("B", at("00:10"), 1, "  First story", T1), ("A", at("01:05"), 2, "Second", ""), ("A", at("06:00"), 1, "Edited", T1),
    }),
    "cross_feed_top_overlap": ("hour_start, item_id, n_feeds, array_join(feed_ids, ','), first_snapshot_ts", {(at("00:00"), 1, 2, "A,B", at("00:05"))}),
    "feed_hour_coverage": ("feed_id, hour_start, n_snapshots, n_valid, sampled_ts, outcome", {
        ("A", at("00:00"), 2, 2, at("00:05"), "posted"), ("A", at("01:00"), 1, 1, at("01:05"), "duplicate"), ("A", at("02:00"), 1, 1, at("02:10"), "error"),
        ("A", at("03:00"), 1, 0, at("03:00"), "error"), ("A", at("04:00"), 1, 1, at("04:00"), "empty"), ("A", at("05:00"), 0, 0, None, "missing"),
        ("A", at("06:00"), 1, 1, at("06:00"), "duplicate"), ("B", at("00:00"), 1, 1, at("00:10"), "duplicate"),
    }),
    "feed_curation_summary": ("feed_id, n_hours, n_posted, n_duplicate, n_error, n_empty, n_missing, n_snapshots", {("A", 7, 1, 2, 2, 1, 1, 7), ("B", 1, 0, 1, 0, 0, 0, 1)}),
    "ingest_quarantine_summary": ("source, day, n_rows, n_invalid, n_null_body, n_repeated", {
        ("feed_snapshots", DAY.date(), 9, 1, 0, 1), ("story_fetches", DAY.date(), 2, 0, 0, 0), ("story_fetches", at("00:00", -1).date(), 3, 1, 0, 0),
    }),
    "posted_cards": ("request_id, title, url, description, color, timestamp, footer_text, footer_icon, size(fields)", {
        (r, "  First story", f"https://dest.example/items/{post_id(r)}", None, 16761095, f"2026-03-02T{clock}:00Z", "Destination", "https://dest.example/favicon.png", 0)
        for r, clock in [(A0, "00:05"), ("override:r1", "00:35")]
    }),
    "attribution_comments": ("post_id, request_id, text", {
        (post_id(r), r, f"This link was posted by [ann](https://news.feedsite.example/user?id=ann) 2 hours ago on [Feedsite]({SITE}1). It received 10 points and 3 comments.")
        for r in (A0, "override:r1")
    }),
    "error_cards": ("event_key, stage, ts, title, color, description like '%boom%', length(description) > 0", {
        ("error:A|2026-03-02 02:00:00", "lookup", at("02:10"), "Error", 16711680, False, True), ("error:A|2026-03-02 03:00:00", "decode", at("03:00"), "Error", 16711680, False, True),
        ("error:manual:c:m3", "lookup", at("00:50"), "Error", 16711680, False, True), ("error:r2", "message", at("00:45"), "Error", 16711680, False, True),
        ("error:3", "poll", at("00:03"), "Error", 16711680, True, True),
    }),
    "notification_alerts": ("poll_id, kind, title, url, description, color, timestamp, footer_text, footer_icon", {
        *((p, "alert", "new notifications", "https://dest.example/relaybot/posts", None, 16761095, f"2026-03-02T{clock}Z", "Destination", "https://dest.example/favicon-notify.png")
          for p, clock in [(2, "00:02:00"), (4, "00:03:30")]),
        (3, "error", "Error", None, "boom", 16711680, None, None, None),
    }),
    "outbox_build": ("event_key, kind, title", {
        (f"posted:{A0}", "posted", "  First story"), ("posted:override:r1", "posted", "  First story"), ("duplicate:manual:c:m1", "duplicate", f"1 dupe(s) found for {T1}:"),
        ("duplicate:manual:c:m2", "duplicate", f"1 dupe(s) found for {T2}:"), ("alert:2", "alert", "new notifications"), ("alert:4", "alert", "new notifications"),
        *((f"error:{key}", "error", "Error") for key in ["A|2026-03-02 02:00:00", "A|2026-03-02 03:00:00", "manual:c:m3", "r2", "3"]),
    }),
    "duplicate_cards": ("request_id, array_join(transform(fields, f -> concat(f.name, '=', f.value)), '; '), footer_text", {
        ("manual:c:m1", f"Title=  First story; Id=https://dest.example/items/{post_id(A0)}; Url={T1}; User=relaybot; Created=25 minutes ago; Sats=0; Comments=0", SITE + "1"),
        ("manual:c:m2", f"Title=Second; Id=https://dest.example/items/103; Url={T2}; User=zed; Created=12 hours ago; Sats=2; Comments=0", SITE + "2"),
    }),
    "lookup_staleness": ("request_id, staleness_s, newer_title", {
        (A0, 3900, True), (B0, 4200, True), ("manual:c:m1", 5400, True), ("override:r1", 5700, True), ("manual:c:m2", 6000, False), (A1, 7500, False), (A6, 3600, False),
    }),
    "lookup_failure_report": ("ref, source, item_id, reason, next_valid_ts", {
        ("A|2026-03-02 02:10:00.000000|1", "scheduled", 3, "fetched_later", at("03:00")), ("manual:c:m3", "manual", 5, "never_fetched", None),
    }),
    "outcome_daily_summary": ("day, origin, outcome, n_requests, n_items, n_urls, n_matches_total", {
        (DAY.date(), "scheduled", "posted", 1, 1, 1, 0), (DAY.date(), "scheduled", "duplicate", 3, 2, 2, 4), (DAY.date(), "manual", "duplicate", 2, 2, 2, 2),
        (DAY.date(), "manual", "error", 1, 1, 0, 0), (DAY.date(), "override", "posted", 1, 1, 1, 0),
    }),
    "story_journey": ("item_id, first_front_ts, first_request_ts, first_post_ts, n_requests, n_posted, n_duplicate, n_error, n_origins", {
        (1, at("00:05"), at("00:05"), at("00:05"), 5, 2, 3, 0, 3), (2, at("00:05"), at("00:40"), None, 2, 0, 2, 0, 2), (5, None, at("00:50"), None, 1, 0, 0, 1, 1),
    }),
    "relay_post_performance": ("origin, category, month, n_posts, total_sats, max_sats, total_comments, n_zero, n_distinct_urls", {("manual", "tech", dt.date(2026, 2, 1), 2, 7, 7, 1, 1, 1)}),
    "poll_health": ("day, n_polls, n_failed, n_on, n_null_flag, max_gap_s, n_late", {(DAY.date(), 5, 1, 3, 1, 60, 1), (at("00:00", 1).date(), 1, 0, 0, 0, 86250, 0)}),
    "author_request_summary": ("author, n_requests, n_stories, n_posted, n_duplicate, n_error, always_published", {("ann", 5, 1, 1, 1, 0, False), ("bo", 2, 1, 0, 1, 0, True), (None, 1, 1, 0, 0, 1, False)}),
    "ledger_category_trend": ("day, category, origin, n_posts, category_posts, curator_share", {
        (at("00:00", -1).date(), "tech", None, 1, 1, 0.0), (at("00:00", -2).date(), "tech", "manual", 2, 2, 1.0), (DAY.date(), "music", None, 1, 1, 0.0),
        (DAY.date(), "tech", "scheduled", 1, 2, 1.0), (DAY.date(), "tech", "override", 1, 2, 1.0),
    }),
    "story_front_page_stints": ("feed_id, item_id, start_ts, end_ts, entry_pos, exit_pos, n_snapshots, left_ts, curated_after_s", {
        ("A", 1, at("00:05"), at("06:00"), 1, 1, 5, None, 0), ("A", 2, at("00:05"), at("01:05"), 2, 1, 3, at("02:10"), 3600), ("A", 3, at("02:10"), at("02:10"), 1, 1, 1, at("06:00"), None),
        ("B", 1, at("00:10"), at("00:10"), 1, 1, 1, None, 0),
    }),
    "fallback_curation_replay": ("feed_id, snapshot_ts, pos, item_id, top_outcome", {
        ("A", at("00:05"), 1, 1, "posted"), ("B", at("00:10"), None, None, "duplicate"), ("A", at("01:05"), None, None, "duplicate"), ("A", at("06:00"), None, None, "duplicate"),
    }),
    "curation_policy_backtest": ("period_min, depth, n_snapshots, n_requests, n_posted, n_first", {
        *((15, depth, 5, requests, 1, 0) for depth, requests in [(1, 5), (3, 8), (10, 8)]),
        *((60, depth, 4, requests, 1, 0) for depth, requests in [(1, 4), (3, 6), (10, 6)]), *((360, depth, 3, requests, 1, 0) for depth, requests in [(1, 3), (3, 4), (10, 4)]),
    }),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("small")
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, schemas.RAW[name]).write.parquet(f"{base}/{name}.parquet")
    return str(base)


def plain(value):
    return value.replace(tzinfo=dt.timezone.utc) if isinstance(value, dt.datetime) else value


@pytest.mark.parametrize("job", EXPECTED)
def test_rows(spark, folder, job):
    columns, expected = EXPECTED[job]
    found = getattr(jobs, job)(spark, folder).selectExpr(f"struct({columns})").collect()
    rows = [tuple(map(plain, row[0])) for row in found]
    assert set(rows) == expected
    assert len(rows) == len(expected)


def test_curation_passes_over_titles_that_do_not_suit(spark, folder, tmp_path):
    """The ledger here teaches that 'Second' suits the category and 'First story' doesn't; a title of unknown words may or may not."""
    for name in ("feed_snapshots", "story_fetches"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{folder}/{name}.parquet")
    posts = [(i, f"https://x.example/p{i}", *(("Second", "tech") if i % 2 else ("First story", "music")), "zed", at("12:00", -1), 0, 0, None) for i in range(20)]
    spark.createDataFrame(posts, schemas.RAW["posted_links"]).write.parquet(f"{tmp_path}/posted_links.parquet")
    rows = jobs.relevant_curation(spark, str(tmp_path)).selectExpr("feed_id", "hour(hour_start)", "outcome", "pos", "item_id", "url", "size(relevance)", "threshold").collect()
    assert set(map(tuple, rows)) == {
        ("A", 0, "posted", 2, 2, T2, 2, 0.5), ("B", 0, "none", None, None, None, 1, 0.5), ("A", 1, "duplicate", 1, 2, T2, 2, 0.5), ("A", 2, "error", None, 3, None, None, 0.5),
        ("A", 3, "error", None, None, None, None, 0.5), ("A", 4, "empty", None, None, None, None, 0.5), ("A", 6, "posted", 1, 1, T1, 1, 0.5),
    }
