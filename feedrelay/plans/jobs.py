"""Every job as a function of (spark, dataset folder) returning a DataFrame.

The folder holds the raw tables as ``<name>.parquet``. Jobs that publish also
add to the post ledger, comments and outbox below their ``output`` folder, and
jobs that decode write their tables and the quarantine there. Without one they use a
folder of the session that belongs to the job and its input. ``feedrelay.sinks.commits``
reads these tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrelay.config import DEFAULTS
from feedrelay.functions.age import relative_age as age_words
from feedrelay.functions.times import epoch_seconds
from feedrelay.plans import activity, alerts, cards, commands, curation, ingest, ledger, publishing, relevance, reports, views
from feedrelay.plans.service import Service
from feedrelay.plans.quarantine import merge_quarantine, quarantined, snapshot_copies, story_fetch_copies
from feedrelay.sinks.commits import TableSet, without_known
from feedrelay.sinks.materialize import materialize
from feedrelay.sinks.outputs import COMMENTS, LEDGER, OUTBOX, output_folder, service_tables
from feedrelay.sinks.story_store import StoryStore
from feedrelay.sources.schemas import STORY_VERSION_COLUMNS
from feedrelay.sources.tables import Tables

# Default instant of the as-of reports: 2026-03-16 00:00:00 UTC.
DEFAULT_AS_OF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def _svc(spark: SparkSession, sf_dir: str, materialized: bool = True) -> Service:
    return Service(Tables(spark, sf_dir), DEFAULTS, materialized)


def _single_read(spark: SparkSession, sf_dir: str) -> Service:
    """A Service for jobs that read each intermediate once: nothing to write ahead."""
    return _svc(spark, sf_dir, materialized=False)


def _output(spark: SparkSession, job: str, sf_dir: str, output: str | None) -> TableSet:
    return service_tables(spark, output or output_folder(spark, job, sf_dir))


def _instant(value: dt.datetime):
    return F.timestamp_micros(F.lit(int(value.timestamp() * 1_000_000)))


# Ingest ---------------------------------------------------------------------
def snapshot_ingest(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    svc, out = _svc(spark, sf_dir), _output(spark, "snapshot_ingest", sf_dir, output)
    invalid = quarantined(snapshot_copies(svc.feed_snapshots))
    out.replace({"ranked": svc.ranked, "quarantine": merge_quarantine(out.read("quarantine"), invalid)})
    return out.read("ranked")


def story_ingest(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    return _write_versions(spark, sf_dir, "story_ingest", output, DataFrame.distinct)


def _write_versions(spark: SparkSession, sf_dir: str, job: str, output: str | None, change) -> DataFrame:
    """Write what ``change`` makes of the valid story versions, repeats included, and the invalid fetches to the quarantine."""
    out = _output(spark, job, sf_dir, output)
    copies = materialize(story_fetch_copies(_svc(spark, sf_dir).story_fetches), "decoded_fetches")
    versions = change(copies.where("valid").select(*STORY_VERSION_COLUMNS))
    out.replace({"story_versions": versions, "quarantine": merge_quarantine(out.read("quarantine"), quarantined(copies))})
    return out.read("story_versions")


def body_quarantine(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Every landed ranking and story fetch that doesn't decode, with its body, copies and reason."""
    svc, out = _svc(spark, sf_dir), _output(spark, "body_quarantine", sf_dir, output)
    invalid = quarantined(snapshot_copies(svc.feed_snapshots)).unionByName(quarantined(story_fetch_copies(svc.story_fetches)))
    out.replace({"quarantine": merge_quarantine(out.read("quarantine"), invalid)})
    return out.read("quarantine")


def chat_message_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _svc(spark, sf_dir).messages


def chat_reaction_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return ingest.chat_reaction_ingest(svc.chat_reactions, svc.chat_messages, svc.settings)


def poll_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return ingest.poll_ingest(svc.status_polls, svc.settings)


def extract_item_refs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _svc(spark, sf_dir).messages.filter(F.col("item_ref").isNotNull()).select(
        "message_id", "channel_id", F.col("item_ref").alias("item_id")
    )


# Stories ----------------------------------------------------------------------
def story_current(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """The latest version of every story, from a store into which the archive is merged."""
    store = StoryStore(spark, output or output_folder(spark, "story_current", sf_dir))
    store.merge(_svc(spark, sf_dir).story_fetches)
    return store.current().select(*reports.CURRENT_COLUMNS)


def stories_as_of(spark: SparkSession, sf_dir: str, t: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return reports.stories_as_of(_single_read(spark, sf_dir).versions, _instant(t))


def story_fetch_compaction(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    return _write_versions(spark, sf_dir, "story_fetch_compaction", output, reports.story_fetch_compaction)


def story_title_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return reports.story_title_edits(svc.versions, svc.settings)


def effective_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _single_read(spark, sf_dir)
    return reports.effective_urls(reports.story_current(svc.versions), svc.settings)


def fit_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _single_read(spark, sf_dir)
    return reports.fit_titles(reports.story_current(svc.versions), svc.settings)


def story_permalinks(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _single_read(spark, sf_dir)
    return reports.story_permalinks(reports.story_current(svc.versions), svc.settings)


def url_shared_stories(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _single_read(spark, sf_dir)
    return reports.url_shared_stories(reports.story_current(svc.versions), svc.settings)


def story_score_at_ages(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return reports.story_score_at_ages(reports.story_current(svc.versions), svc.versions, settings=svc.settings)


# Rankings and curation ---------------------------------------------------------
def hourly_snapshot_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _svc(spark, sf_dir).sample


def front_page(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return curation.front_page(svc.ranked, svc.settings.front_page_size)


def front_page_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return reports.front_page_history(curation.front_page(svc.ranked, svc.settings.front_page_size))


def snapshot_rank_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return reports.snapshot_rank_changes(curation.front_page(svc.ranked, svc.settings.front_page_size), svc.settings)


def story_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return curation.story_lookup_rows(_svc(spark, sf_dir).front_looked_up)


def snapshot_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return curation.snapshot_gate_rows(_svc(spark, sf_dir).gated)


def curate_top_story(spark: SparkSession, sf_dir: str) -> DataFrame:
    return views.curate_top_story(_svc(spark, sf_dir))


def scheduled_curation(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    svc = _svc(spark, sf_dir)
    rows = views.scheduled_curation(svc)
    errors = cards.error_cards(rows, svc.decided_scheduled, None, None, svc.settings)
    _write_posts(svc, svc.decided_scheduled, errors, _output(spark, "scheduled_curation", sf_dir, output))
    return rows


def fallback_curation_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    return views.fallback_curation_replay(_svc(spark, sf_dir))


def relevant_curation(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Hourly curation that passes over titles that don't suit the category."""
    svc = _svc(spark, sf_dir)
    choices, threshold = views.with_relevant_choice(svc)
    rows = views.scheduled_curation(svc)
    errors = cards.error_cards(rows, svc.decided_scheduled, None, None, svc.settings)
    _write_posts(svc, svc.decided_scheduled, errors, _output(spark, "relevant_curation", sf_dir, output))
    return rows.join(choices, ["feed_id", "hour_start"], "left").select(
        "feed_id", "hour_start", "snapshot_ts", F.coalesce("outcome", F.lit("none")).alias("outcome"), "stage", "pos", "item_id", "url", "title",
        "post_id", "n_matches", "relevance", F.lit(threshold).cast("double").alias("threshold"),
    )


def curation_policy_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return views.policy_backtest(_svc(spark, sf_dir))


def story_front_page_stints(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    decoded = materialize(ingest.decoded_snapshots(svc.feed_snapshots), "decoded_snapshots")
    front = curation.front_page(ingest.explode_ranking(decoded), svc.settings.front_page_size)
    return activity.front_page_stints(decoded, front, views.curate_top_story(svc), svc.settings)


def cross_feed_top_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    return views.cross_feed_top_overlap(_svc(spark, sf_dir))


def feed_hour_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return reports.feed_hour_coverage(svc.feed_snapshots, views.scheduled_curation(svc))


def feed_curation_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return reports.feed_curation_summary(reports.feed_hour_coverage(svc.feed_snapshots, views.scheduled_curation(svc)))


def ingest_quarantine_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return reports.ingest_quarantine_summary(svc.feed_snapshots, svc.story_fetches)


# Commands ------------------------------------------------------------------------
def manual_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _svc(spark, sf_dir).manual


def override_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _svc(spark, sf_dir).overrides


def request_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    return views.request_union(_svc(spark, sf_dir))


def on_demand_posting(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    svc = _svc(spark, sf_dir)
    errors = cards.error_cards(None, svc.decided_manual, None, None, svc.settings)
    _write_posts(svc, svc.decided_manual, errors, _output(spark, "on_demand_posting", sf_dir, output))
    return views.on_demand_posting(svc)


def duplicate_override(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    svc = _svc(spark, sf_dir)
    rows = views.duplicate_override(svc)
    errors = cards.error_cards(None, svc.decided_overrides, rows, None, svc.settings)
    _write_posts(svc, svc.decided_overrides, errors, _output(spark, "duplicate_override", sf_dir, output))
    return rows.select(*views.DUPLICATE_OVERRIDE_COLUMNS)


def override_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return views.override_audit(_svc(spark, sf_dir))


def duplicate_report_response_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    skips = commands.qualifying_reactions(svc.reactions, svc.settings)
    return activity.report_response_times(svc.messages, skips, views.duplicate_override(svc))


def ignored_story_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return activity.ignored_story_links(svc.chat_messages, svc.manual, svc.decided_all, svc.settings)


def chat_user_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return views.chat_user_activity(_svc(spark, sf_dir))


# Publishing ----------------------------------------------------------------------
def _write_posts(svc: Service, decided: DataFrame, errors: DataFrame, out: TableSet) -> None:
    """Add the posts that the ledger doesn't hold, the comments, and the cards of all decisions, in one commit."""
    posts = publishing.new_ledger_rows(decided, svc.settings)
    out.add({
        LEDGER: without_known(posts, svc.posted_links, "request_id"),
        COMMENTS: cards.attribution_comments(decided, svc.settings),
        OUTBOX: views.outbox_of(decided, errors, svc),
    })


def publish_all_origins(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    svc = _svc(spark, sf_dir)
    _write_posts(svc, svc.decided_all, views.error_cards(svc, with_polls=False), _output(spark, "publish_all_origins", sf_dir, output))
    return publishing.publish_rows(svc.decided_all)


def service_run_reconciliation(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Publish all origins' requests, then hold each request against what the written tables say about it."""
    out = _output(spark, "service_run_reconciliation", sf_dir, output)
    requests = publish_all_origins(spark, sf_dir, out.folder)
    return reports.service_run_reconciliation(requests, _svc(spark, sf_dir).posted_links, *map(out.read, (LEDGER, COMMENTS, OUTBOX)))


def outcome_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _svc(spark, sf_dir).decided_all.select(
        "request_id", "ts", "skip_dupes", "url", "outcome", "ledger_matches", "earlier_posts"
    )


def first_per_url(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _svc(spark, sf_dir).decided_all.filter(F.col("found")).select(
        "request_id", "ts", "item_id", "skip_dupes", "url", "url_rank", "forced_before"
    )


def drop_published(spark: SparkSession, sf_dir: str) -> DataFrame:
    kept = _svc(spark, sf_dir).decided_all.filter(
        F.col("found") & (F.col("skip_dupes") | (F.col("ledger_matches") == 0))
    )
    return kept.select("request_id", "ts", "item_id", "skip_dupes", "url", "ledger_matches")


def ledger_upsert(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    svc = _svc(spark, sf_dir)
    out = _output(spark, "ledger_upsert", sf_dir, output)
    additions = publishing.new_ledger_rows(svc.decided_all, svc.settings)
    out.replace({LEDGER: publishing.ledger_upsert(svc.posted_links, additions)})
    return out.read(LEDGER)


def duplicate_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return publishing.duplicate_matches(svc.decided_all, svc.posted_links, settings=svc.settings)


def duplicate_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    return views.duplicate_lists(_svc(spark, sf_dir)).drop("ts")


def duplicate_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    return views.duplicate_cards(_svc(spark, sf_dir))


def duplicate_report_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    return views.duplicate_report_roundtrip(_svc(spark, sf_dir))


def posted_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return cards.posted_cards(svc.decided_all, svc.settings).drop("ts")


def attribution_comments(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    svc = _svc(spark, sf_dir)
    out = _output(spark, "attribution_comments", sf_dir, output)
    out.add({COMMENTS: cards.attribution_comments(svc.decided_all, svc.settings)})
    return out.read(COMMENTS)


def error_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    return views.error_cards(_svc(spark, sf_dir))


def outbox_build(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    out = _output(spark, "outbox_build", sf_dir, output)
    out.add({OUTBOX: views.outbox_build(_svc(spark, sf_dir))})
    return out.read(OUTBOX)


def lookup_staleness(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return reports.lookup_staleness(svc.decided_all, svc.versions, svc.settings)


def lookup_failure_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return reports.lookup_failure_report(svc.front_shared, svc.decided_all, svc.story_fetches)


def outcome_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.outcome_daily_summary(_svc(spark, sf_dir).decided_all)


def story_journey(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return reports.story_journey(svc.decided_all, curation.front_page(svc.ranked, svc.settings.front_page_size))


def top_requested_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return reports.top_requested_urls(svc.decided_all, svc.posted_links)


# Ledger ----------------------------------------------------------------------------
def ledger_category_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    merged = publishing.ledger_upsert(svc.posted_links, publishing.new_ledger_rows(svc.decided_all, svc.settings))
    return activity.ledger_category_trend(merged, svc.settings)


def author_request_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return activity.author_request_summary(svc.decided_all, reports.story_current(svc.versions))


def ledger_url_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.ledger_url_collisions(_svc(spark, sf_dir).posted_links)


def relay_post_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.relay_post_performance(_svc(spark, sf_dir).posted_links)


def missed_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return ledger.missed_duplicates(svc.decided_all, svc.posted_links, svc.settings)


def story_relevance(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _single_read(spark, sf_dir)
    return relevance.story_relevance(svc.posted_links, reports.story_current(svc.versions), svc.settings)


def author_sats_earned(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _single_read(spark, sf_dir)
    return ledger.author_sats_earned(svc.posted_links, reports.story_current(svc.versions), svc.settings)


def relative_age(spark: SparkSession, sf_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    posts = _svc(spark, sf_dir).posted_links
    age_s = epoch_seconds(_instant(as_of)) - epoch_seconds(F.col("created_ts"))
    return posts.select("post_id", "created_ts", age_s.alias("age_s"), age_words(age_s).alias("age"))


# Notification polls ----------------------------------------------------------------
def rising_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return alerts.rising_edges(svc.status_polls, svc.settings)


def notification_alerts(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    svc = _svc(spark, sf_dir)
    rows = materialize(cards.alert_cards(alerts.rising_edges(svc.status_polls, svc.settings), svc.settings), "alert_cards")
    _output(spark, "notification_alerts", sf_dir, output).add({OUTBOX: cards.keyed_alerts(rows)})
    return rows.drop("fields")


def notification_flag_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return alerts.flag_runs(svc.status_polls, svc.settings)


def poll_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    svc = _svc(spark, sf_dir)
    return alerts.poll_health(ingest.poll_order(svc.status_polls, svc.settings))
