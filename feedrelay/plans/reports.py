"""Operating reports over the decoded tables and the decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrelay.config import DEFAULTS, Settings
from feedrelay.functions.ids import origin_of
from feedrelay.functions.links import effective_url, item_link, user_link
from feedrelay.functions.times import time_bucket, utc_day, utc_hour, utc_month
from feedrelay.functions.titles import fit_title
from feedrelay.operators.prefix import Running, running
from feedrelay.plans.curation import VERSION_ORDER, VERSION_PAYLOAD, lookup_versions
from feedrelay.plans.ingest import seconds_between
from feedrelay.sources.evaluate import with_evaluated
from feedrelay.sources.snapshots import snapshot_body_check
from feedrelay.sources.stories import with_decoded_story

CURRENT_COLUMNS = [
    "item_id", "fetched_ts", "first_fetched_ts", "n_versions", "author", "created_s",
    "n_comments", "kids", "score", "title", "url", "type",
]
VERSION_FIELDS = ["fetched_ts", "author", "created_s", "n_comments", "kids", "score", "title", "url", "type"]


def _latest_record():
    return F.max(F.struct(*[F.col(c) for c in VERSION_ORDER + VERSION_PAYLOAD]))


def story_current(versions: DataFrame) -> DataFrame:
    """Latest valid version of every story, with first fetch time and version count.

    max over (fetched_ts, score, n_comments, title, url, author, ...) picks the
    latest version and breaks fetch-time ties the same way as lookups; being a
    partial aggregate, a story with a huge archive costs one row per task.
    """
    agg = versions.groupBy("item_id").agg(
        _latest_record().alias("v"),
        F.min("fetched_ts").alias("first_fetched_ts"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return agg.select(
        "item_id", F.col("v.fetched_ts").alias("fetched_ts"), "first_fetched_ts", "n_versions",
        *[F.col(f"v.{c}").alias(c) for c in VERSION_FIELDS if c != "fetched_ts"],
    ).select(*CURRENT_COLUMNS)


def stories_as_of(versions: DataFrame, t) -> DataFrame:
    """The story table as it stood at instant ``t`` (a timestamp column or literal)."""
    upto = versions.filter(F.col("fetched_ts") <= t)
    agg = upto.groupBy("item_id").agg(_latest_record().alias("v"))
    return agg.select("item_id", *[F.col(f"v.{c}").alias(c) for c in VERSION_FIELDS])


def story_fetch_compaction(versions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Versions at which some story value changed; lookups give the same values. Repeated versions count once.

    Neighbours are compared within each hour of a story, so all of its versions are shuffled once. Only the first
    version of an hour has its predecessor elsewhere: these meet the values at the end of the story's hour before.
    """
    value_cols = ["author", "created_s", "n_comments", "kids", "score", "title", "url", "type"]
    value = F.struct(*value_cols)
    hour = Window.partitionBy("item_id", "hour").orderBy(*VERSION_ORDER, *VERSION_PAYLOAD)
    whole = hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = versions.withColumn("hour", time_bucket(F.col("fetched_ts"), settings.bucket_seconds)).withColumns(
        {"prev": F.lag(value).over(hour), "last": F.last(value).over(whole)}
    )

    def changed(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("prev").isNull() | ~value.eqNullSafe(F.col("prev"))).select("item_id", *VERSION_FIELDS)

    firsts = placed.filter(F.col("prev").isNull()).withColumn("last", F.when(~value.eqNullSafe(F.col("last")), F.col("last")))
    before = F.lag(F.coalesce("last", value)).over(Window.partitionBy("item_id").orderBy("hour"))
    return changed(placed.filter(F.col("prev").isNotNull())).unionByName(changed(firsts.withColumn("prev", before)))


def story_title_edits(versions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Every title change between consecutive valid versions of a story."""
    order_cols = VERSION_ORDER + VERSION_PAYLOAD
    scanned = running(
        versions,
        keys=["item_id"],
        order=[F.col(c) for c in order_cols],
        bucket=time_bucket(F.col("fetched_ts"), settings.bucket_seconds),
        specs=[Running("prev", "max", F.struct(*[F.col(c) for c in order_cols]))],
    )
    return scanned.filter(F.col("prev").isNotNull() & (F.col("prev.title") != F.col("title"))).select(
        "item_id",
        "fetched_ts",
        F.col("prev.title").alias("old_title"),
        F.col("title").alias("new_title"),
    )


def effective_urls(current: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return current.select(
        "item_id",
        "url",
        effective_url(F.col("url"), F.col("item_id"), settings).alias("effective_url"),
        (F.col("url") == "").alias("is_permalink"),
    )


def fit_titles(current: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    fitted = fit_title(F.col("title"), settings.title_budget_bytes)
    return current.select(
        "item_id",
        "title",
        fitted.alias("fitted_title"),
        F.octet_length("title").cast("int").alias("bytes_in"),
        F.octet_length(fitted).cast("int").alias("bytes_out"),
    )


def story_permalinks(current: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Source-site item and author links of every current story."""
    return current.select(
        "item_id",
        "author",
        item_link(F.col("item_id"), settings).alias("item_link"),
        user_link(F.col("author"), settings).alias("author_link"),
    )


def url_shared_stories(current: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Effective URLs held by at least two current stories, with their ids ascending.

    The count is a partial aggregate; only URLs that are shared keep their id
    list, and each list is as long as its group, which the report must show.
    """
    eff = current.select("item_id", effective_url(F.col("url"), F.col("item_id"), settings).alias("effective_url"))
    groups = eff.groupBy("effective_url").agg(
        F.count(F.lit(1)).alias("n_items"), F.array_sort(F.collect_list("item_id")).alias("item_ids")
    )
    return groups.filter(F.col("n_items") >= 2)


#: 9999-12-30 00:00:00 UTC in Unix seconds.
LAST_SECOND = 253_402_128_000


def story_score_at_ages(
    current: DataFrame, versions: DataFrame, hours: tuple[int, ...] = (1, 6, 24), settings: Settings = DEFAULTS
) -> DataFrame:
    """Score and comment count of every dated story 1, 6 and 24 hours after creation.

    Each (story, age) is an as-of lookup at created_s + age; null when the
    archive has no version by then.
    """
    ages = F.explode(F.array(*[F.lit(h) for h in hours])).alias("age_h")
    # Creation times past the last timestamp come from sources that write other units; every version precedes them.
    created = F.least("created_s", F.lit(LAST_SECOND))
    lookups = current.filter(F.col("created_s") > 0).select("item_id", "created_s", ages).withColumn(
        "at", F.timestamp_seconds(created + F.col("age_h") * 3600)
    )
    looked = lookup_versions(lookups, "at", versions, settings)
    pivoted = looked.groupBy("item_id", "created_s").pivot("age_h", list(hours)).agg(
        F.first(F.col("version.score")).alias("score"), F.first(F.col("version.n_comments")).alias("n_comments")
    )
    out = [F.col("item_id"), F.col("created_s")]
    for h in hours:
        out += [F.col(f"{h}_score").alias(f"score_h{h}"), F.col(f"{h}_n_comments").alias(f"comments_h{h}")]
    return pivoted.select(*out)


def ledger_url_collisions(ledger: DataFrame) -> DataFrame:
    rows = ledger.filter(F.col("url").isNotNull())
    return rows.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.countDistinct("user_name").alias("n_users"),
        F.min("created_ts").alias("first_created_ts"),
        F.max("created_ts").alias("last_created_ts"),
        F.sum("sats").alias("total_sats"),
        F.count("request_id").alias("n_relayed"),
    ).filter(F.col("n_posts") >= 2)


def relay_post_performance(ledger: DataFrame) -> DataFrame:
    own = ledger.filter(F.col("request_id").isNotNull()).withColumns(
        {"origin": origin_of(F.col("request_id")), "month": utc_month(F.col("created_ts"))}
    )
    return own.groupBy("origin", "category", "month").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("sats").alias("total_sats"),
        F.max("sats").alias("max_sats"),
        F.sum("n_comments").alias("total_comments"),
        F.sum(((F.col("sats") == 0) & (F.col("n_comments") == 0)).cast("bigint")).alias("n_zero"),
        F.countDistinct("url").alias("n_distinct_urls"),
    )


def front_page_history(front: DataFrame) -> DataFrame:
    """Per feed and item: presence on the front page over all rankings."""
    per_snapshot = front.groupBy("feed_id", "item_id", "snapshot_ts").agg(F.min("pos").alias("pos"))
    return per_snapshot.groupBy("feed_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min("snapshot_ts").alias("first_seen_ts"),
        F.max("snapshot_ts").alias("last_seen_ts"),
        F.min("pos").cast("int").alias("best_pos"),
        F.sum((F.col("pos") == 1).cast("bigint")).alias("n_top"),
    )


def snapshot_rank_changes(front: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per feed, how each front page differs from the previous ranking.

    A front set has at most 30 ids, so collecting it per ranking is bounded;
    the previous ranking comes from a bucketed running max over snapshot_ts.
    """
    sets = front.groupBy("feed_id", "snapshot_ts").agg(
        F.array_sort(F.collect_set("item_id")).alias("ids"),
        F.max(F.when(F.col("pos") == 1, F.col("item_id"))).alias("top"),
    )
    scanned = running(
        sets,
        keys=["feed_id"],
        order=[F.col("snapshot_ts")],
        bucket=time_bucket(F.col("snapshot_ts"), settings.bucket_seconds),
        specs=[Running("prev", "max", F.struct(F.col("snapshot_ts"), F.col("ids"), F.col("top")))],
    )
    kept = F.size(F.array_intersect(F.col("ids"), F.col("prev.ids")))
    return scanned.filter(F.col("prev").isNotNull()).select(
        "feed_id",
        "snapshot_ts",
        F.col("prev.snapshot_ts").alias("prev_ts"),
        (F.size("ids") - kept).cast("bigint").alias("n_entered"),
        (F.size("prev.ids") - kept).cast("bigint").alias("n_left"),
        kept.cast("bigint").alias("n_kept"),
        (~F.col("top").eqNullSafe(F.col("prev.top"))).alias("top_changed"),
    )


def feed_hour_coverage(feed_snapshots: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Every UTC hour of each feed's span, with what landed and what curation did."""
    distinct_rows = feed_snapshots.select("feed_id", "snapshot_ts", "body").distinct()
    parsed = with_evaluated(distinct_rows, "_v", F.try_parse_json(F.col("body")))
    valid, _, _ = snapshot_body_check(F.col("body"), F.col("_v"))
    per_hour = parsed.withColumn("hour_start", utc_hour(F.col("snapshot_ts"))).groupBy("feed_id", "hour_start").agg(
        F.count(F.lit(1)).alias("n_snapshots"), F.sum(valid.cast("bigint")).alias("n_valid")
    )
    span = per_hour.groupBy("feed_id").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    hours = span.select(
        "feed_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    sched = scheduled.select("feed_id", "hour_start", F.col("snapshot_ts").alias("sampled_ts"), "outcome")
    joined = hours.join(per_hour, ["feed_id", "hour_start"], "left").join(sched, ["feed_id", "hour_start"], "left")
    return joined.select(
        "feed_id",
        "hour_start",
        F.coalesce(F.col("n_snapshots"), F.lit(0).cast("bigint")).alias("n_snapshots"),
        F.coalesce(F.col("n_valid"), F.lit(0).cast("bigint")).alias("n_valid"),
        "sampled_ts",
        F.coalesce(F.col("outcome"), F.lit("missing")).alias("outcome"),
    )


def feed_curation_summary(coverage: DataFrame) -> DataFrame:
    def n(outcome: str):
        return F.sum((F.col("outcome") == outcome).cast("bigint")).alias(f"n_{outcome}")

    return coverage.withColumn("day", utc_day(F.col("hour_start"))).groupBy("feed_id", "day").agg(
        F.count(F.lit(1)).alias("n_hours"),
        n("posted"), n("duplicate"), n("error"), n("empty"), n("missing"),
        F.sum("n_snapshots").alias("n_snapshots"),
    )


def ingest_quarantine_summary(feed_snapshots: DataFrame, story_fetches: DataFrame) -> DataFrame:
    """Per raw table and UTC day: rows, invalid bodies, null bodies and repeats.

    Copies are grouped first (one row per distinct stored row, with its copy
    count), so each body is decoded once however often it landed.
    """
    a = _counts_with_validity(
        feed_snapshots.select("feed_id", "snapshot_ts", "body"), "feed_snapshots", "snapshot_ts", _snapshot_valid
    )
    b = _counts_with_validity(
        story_fetches.select("item_id", "fetched_ts", "body"), "story_fetches", "fetched_ts", with_decoded_story
    )
    return a.unionByName(b)


def _snapshot_valid(df: DataFrame) -> DataFrame:
    parsed = with_evaluated(df, "_v", F.try_parse_json(F.col("body")))
    valid, _, _ = snapshot_body_check(F.col("body"), F.col("_v"))
    return parsed.withColumn("valid", valid).drop("_v")


def _counts_with_validity(rows: DataFrame, source: str, ts_col: str, decode) -> DataFrame:
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    checked = decode(copies).withColumn("day", utc_day(F.col(ts_col)))
    return checked.groupBy("day").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(~F.col("valid"), F.col("n")).otherwise(F.lit(0))).alias("n_invalid"),
        F.sum(F.when(F.col("body").isNull(), F.col("n")).otherwise(F.lit(0))).alias("n_null_body"),
        (F.sum("n") - F.count(F.lit(1))).alias("n_repeated"),
    ).select(F.lit(source).alias("source"), "day", "n_rows", "n_invalid", "n_null_body", "n_repeated")


def outcome_daily_summary(decided: DataFrame) -> DataFrame:
    return decided.withColumn("day", utc_day(F.col("ts"))).groupBy("day", "origin", "outcome").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.countDistinct("item_id").alias("n_items"),
        F.countDistinct("url").alias("n_urls"),
        F.sum(F.coalesce(F.col("n_matches"), F.lit(0))).alias("n_matches_total"),
    )


def story_journey(decided: DataFrame, front: DataFrame) -> DataFrame:
    """Per requested story: first front-page sighting, first request, first post, outcomes."""
    first_front = front.groupBy("item_id").agg(F.min("snapshot_ts").alias("first_front_ts"))

    def n(outcome: str):
        return F.sum((F.col("outcome") == outcome).cast("bigint")).alias(f"n_{outcome}")

    per_item = decided.groupBy("item_id").agg(
        F.min("ts").alias("first_request_ts"),
        F.min(F.when(F.col("outcome") == "posted", F.col("ts"))).alias("first_post_ts"),
        F.count(F.lit(1)).alias("n_requests"),
        n("posted"), n("duplicate"), n("error"),
        F.countDistinct("origin").cast("int").alias("n_origins"),
    )
    return per_item.join(first_front, "item_id", "left").select(
        "item_id", "first_front_ts", "first_request_ts", "first_post_ts",
        "n_requests", "n_posted", "n_duplicate", "n_error", "n_origins",
    )


def top_requested_urls(decided: DataFrame, ledger: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` effective URLs with the most decided (non-error) requests.

    Ties go to the smaller URL in byte order. The top ``k`` is taken before the
    ledger is consulted, so only the ledger rows of those URLs are counted.
    """
    per_url = decided.filter(F.col("outcome") != "error").groupBy("url").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum((F.col("outcome") == "posted").cast("bigint")).alias("n_posted"),
        F.sum((F.col("outcome") == "duplicate").cast("bigint")).alias("n_duplicate"),
        F.countDistinct("item_id").alias("n_items"),
    )
    order = [F.col("n_requests").desc(), F.col("url")]
    top = per_url.orderBy(*order).limit(k)
    posts = ledger.join(top.select("url"), "url", "left_semi").groupBy("url").agg(
        F.count(F.lit(1)).alias("ledger_posts")
    )
    # At most k rows reach this window, so one partition holds them all.
    ranked = top.join(posts, "url", "left").withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "url", "n_requests", "n_posted", "n_duplicate", "n_items",
        F.coalesce(F.col("ledger_posts"), F.lit(0).cast("bigint")).alias("ledger_posts"),
    )


def lookup_staleness(decided: DataFrame, versions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """How old the version behind each decided request was, and whether a later
    valid version carries a different title.

    Per story and fetch time the min and max title are taken, and a bucketed
    running scan in descending time gives, for each fetch time, the titles of
    all strictly later versions.
    """
    per_ts = versions.groupBy("item_id", "fetched_ts").agg(
        F.min("title").alias("lo"), F.max("title").alias("hi")
    )
    later = running(
        per_ts,
        keys=["item_id"],
        order=[F.col("fetched_ts").desc()],
        bucket=-time_bucket(F.col("fetched_ts"), settings.bucket_seconds),
        specs=[Running("later_lo", "min", F.col("lo")), Running("later_hi", "max", F.col("hi"))],
    ).select("item_id", "fetched_ts", "later_lo", "later_hi")
    used = decided.filter(F.col("outcome") != "error").select(
        "request_id", "item_id", "ts", F.col("version.fetched_ts").alias("fetched_ts"),
        F.col("version.title").alias("used_title"),
    )
    joined = used.join(later, ["item_id", "fetched_ts"], "left")
    differs = (F.col("later_lo") != F.col("used_title")) | (F.col("later_hi") != F.col("used_title"))
    return joined.select(
        "request_id", "item_id", "ts", "fetched_ts",
        seconds_between(F.col("fetched_ts"), F.col("ts")).alias("staleness_s"),
        F.coalesce(differs, F.lit(False)).alias("newer_title"),
    )


def lookup_failure_report(
    looked_front: DataFrame, decided: DataFrame, story_fetches: DataFrame
) -> DataFrame:
    """Why each failed lookup failed.

    A lookup fails when no valid version exists at or before the needed time,
    so the next valid version after it is simply the story's first valid
    fetch; one grouped pass over the decoded archive answers all three cases.
    """
    fetch_stats = with_decoded_story(story_fetches.select("item_id", "fetched_ts", "body")).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.when(F.col("valid"), F.col("fetched_ts"))).alias("first_valid_ts"),
    )
    front_failed = looked_front.filter(F.col("version").isNull()).select(
        F.concat_ws("|", F.col("feed_id"), _micro_text(F.col("snapshot_ts")), F.col("pos").cast("string")).alias("ref"),
        F.lit("scheduled").alias("source"),
        "item_id",
        F.col("snapshot_ts").alias("needed_ts"),
    )
    req_failed = decided.filter((F.col("outcome") == "error") & (F.col("origin") != "scheduled")).select(
        F.col("request_id").alias("ref"), F.col("origin").alias("source"), "item_id", F.col("ts").alias("needed_ts")
    )
    failed = front_failed.unionByName(req_failed).join(fetch_stats, "item_id", "left")
    reason = (
        F.when(F.col("n_rows").isNull(), F.lit("never_fetched"))
        .when(F.col("first_valid_ts").isNull(), F.lit("invalid_only"))
        .otherwise(F.lit("fetched_later"))
    )
    return failed.select(
        "ref", "source", "item_id", "needed_ts", reason.alias("reason"),
        F.when(F.col("first_valid_ts") > F.col("needed_ts"), F.col("first_valid_ts")).alias("next_valid_ts"),
    )


def _micro_text(ts):
    from feedrelay.functions.times import utc_format

    return utc_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def service_run_reconciliation(requests: DataFrame, held: DataFrame, ledger: DataFrame, comments: DataFrame, outbox: DataFrame) -> DataFrame:
    """Per request, the posts, comments and cards found in the written tables, and whether they are as its outcome asks.

    held: the ledger before the run. A request that it knows gets no second post.
    """
    known = held.where(F.col("request_id").isNotNull()).select("request_id").distinct().withColumn("known", F.lit(True))

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("request_id").agg(F.count("*").alias(name))

    kinds = {"posted": "n_posted_cards", "duplicate": "n_reports", "error": "n_error_cards"}
    split = outbox.select(F.substring_index("event_key", ":", 1).alias("kind"), F.expr("substring(event_key, instr(event_key, ':') + 1)").alias("request_id"))
    cards = split.groupBy("request_id").agg(*[F.count(F.when(F.col("kind") == kind, 1)).alias(name) for kind, name in kinds.items()])
    new_posts = ledger.join(known, "request_id", "left_anti")
    rows = requests.select("request_id", "origin", "outcome").join(known, "request_id", "left")
    for found in (counted(new_posts, "n_posts"), counted(comments, "n_comments"), cards):
        rows = rows.join(found, "request_id", "left")
    names = ["n_posts", "n_comments", *kinds.values()]
    posted, reported = F.col("outcome") == "posted", (F.col("outcome") == "duplicate") & (F.col("origin") == "manual")
    wanted = [posted & F.col("known").isNull(), posted, posted, reported, F.col("outcome") == "error"]
    rows = rows.withColumns({name: F.coalesce(name, F.lit(0).cast("bigint")) for name in names})
    ok = F.lit(True)
    for name, one in zip(names, wanted):
        ok = ok & (F.col(name) == one.cast("bigint"))
    return rows.select("request_id", "origin", "outcome", *names, ok.alias("ok"))
