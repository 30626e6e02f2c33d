"""Query-shaped views over a ``Service``: the rows each job returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrelay.functions.ids import post_id
from feedrelay.functions.links import effective_url, item_ref
from feedrelay.operators.choice import choose_in_turn
from feedrelay.plans import cards, publishing
from feedrelay.plans.curation import (
    curate_top_story_rows,
    curated,
    decoded_sample,
    earliest_in,
    front_page_lookups,
    gate,
    lookup_versions,
    scheduled_requests,
)
from feedrelay.plans.relevance import title_scores
from feedrelay.plans.service import Service
from feedrelay.sinks.materialize import materialize


def scheduled_curation(svc: Service) -> DataFrame:
    """Per feed hour: the sampled ranking's fate and, for requests, the decision."""
    sample = svc.decoded_sample.select(
        "feed_id", "hour_start", "snapshot_ts", "valid", F.size("ids").alias("n_ids")
    )
    gated = svc.gated.select(
        "feed_id", "hour_start", F.col("passed"), F.col("failed_item_id")
    )
    decided = svc.decided_scheduled.select(
        "feed_id", "hour_start", F.col("outcome").alias("decision"), F.col("item_id").alias("req_item"),
        "url", "title", "post_id", "n_matches",
    )
    j = sample.join(gated, ["feed_id", "hour_start"], "left").join(decided, ["feed_id", "hour_start"], "left")
    invalid = ~F.col("valid")
    empty = F.col("valid") & (F.col("n_ids") == 0)
    failed = F.col("valid") & (F.col("n_ids") > 0) & ~F.col("passed")
    outcome = (
        F.when(invalid, F.lit("error")).when(empty, F.lit("empty")).when(failed, F.lit("error"))
        .otherwise(F.col("decision"))
    )
    stage = F.when(invalid, F.lit("decode")).when(failed, F.lit("lookup"))
    item = F.when(failed, F.col("failed_item_id")).otherwise(F.col("req_item"))
    return j.select(
        "feed_id", "hour_start", "snapshot_ts", outcome.alias("outcome"), stage.alias("stage"),
        item.alias("item_id"), "url", "title", "post_id", "n_matches",
    )


def curate_top_story(svc: Service) -> DataFrame:
    return curate_top_story_rows(curated(svc.gated))


def fallback_curation_replay(svc: Service) -> DataFrame:
    """Per passed hourly ranking, the first front-page story whose URL was free when its turn came."""
    requests = scheduled_requests(curated(svc.gated)).select("feed_id", F.col("ts").alias("snapshot_ts"), F.struct("ts", "request_id").alias("turn"))
    url = effective_url(F.col("version.url"), F.col("item_id"), svc.settings)
    front = svc.front_looked_up.select("feed_id", "snapshot_ts", "pos", "item_id", url.alias("option"))
    free = front.join(requests, ["feed_id", "snapshot_ts"]).join(svc.posted_links.select(F.col("url").alias("option")), "option", "left_anti")
    choices = choose_in_turn(free.select("turn", F.struct("pos", "item_id").alias("place"), "option"))
    top = svc.decided_scheduled.select("feed_id", F.col("ts").alias("snapshot_ts"), F.col("outcome").alias("top_outcome"))
    return requests.join(choices, "turn", "left").join(top, ["feed_id", "snapshot_ts"]).select(
        "feed_id", "snapshot_ts", F.col("place.pos").alias("pos"), F.col("place.item_id").alias("item_id"), F.col("option").alias("url"), "top_outcome"
    )


def with_relevant_choice(svc: Service) -> tuple[DataFrame, float | None]:
    """Let ``svc`` request the first relevant title of each passed ranking instead of its first story.

    Returns each ranking's scores in order of position, and the score from which a title is relevant.
    """
    front = svc.front_looked_up.join(svc.gated.filter("passed").select("feed_id", "hour_start"), ["feed_id", "hour_start"])
    front = front.withColumn("title", F.col("version.title"))
    scores, share = title_scores(svc.posted_links, front, svc.settings)
    threshold = share if share not in (0, 1) else None
    fits = F.lit(True) if threshold is None else F.col("relevance") >= threshold
    rows = front.join(scores, "title").groupBy("feed_id", "hour_start", "snapshot_ts").agg(
        F.array_sort(F.collect_list(F.struct("pos", "relevance")))["relevance"].alias("relevance"),
        F.min(F.when(fits, F.struct("pos", "item_id", "version"))).alias("choice"),
    )
    rows = materialize(rows, "relevant_choices")
    picked = rows.filter(F.col("choice").isNotNull()).select("feed_id", "hour_start", "snapshot_ts", "choice.item_id", "choice.version")
    svc.__dict__["scheduled"] = publishing.with_request_story(scheduled_requests(picked), svc.settings)
    return rows.select("feed_id", "hour_start", "choice.pos", "relevance"), threshold


def policy_backtest(svc: Service, periods: tuple[int, ...] = (15, 60, 360), depths: tuple[int, ...] = (1, 3, 10)) -> DataFrame:
    """What each curation rhythm (minutes) and depth would have posted, and before whom.

    All rhythms' rankings are looked up together, each once. Under a policy only a link's first request can be
    posted: what blocks it blocks all later ones too. So the loop over requests is one minimum by
    link, held against the link's first post by somebody else.
    """
    minute = 60_000_000
    samples = None
    for period in periods:
        us = F.unix_micros("snapshot_ts")
        one = earliest_in(svc.feed_snapshots, F.timestamp_micros(us - F.pmod(us, F.lit(period * minute)))).withColumn("period_min", F.lit(period))
        samples = one if samples is None else samples.unionByName(one)
    samples = materialize(samples, "policy_samples")
    once = samples.groupBy("feed_id", "snapshot_ts").agg(F.max("body").alias("body")).withColumn("hour_start", F.col("snapshot_ts"))
    lookups = front_page_lookups(decoded_sample(once), svc.settings)
    looked = materialize(lookup_versions(lookups, "snapshot_ts", svc.versions_for(lookups), svc.settings), "policy_lookups")
    used = samples.join(gate(looked).filter("passed").select("feed_id", "snapshot_ts"), ["feed_id", "snapshot_ts"]).select("period_min", "feed_id", "snapshot_ts")

    policies = svc.posted_links.sparkSession.createDataFrame([(p, d) for p in periods for d in depths], "period_min int, depth int")
    url = effective_url(F.col("version.url"), F.col("item_id"), svc.settings)
    requests = (
        looked.filter(F.col("pos") <= max(depths)).select("feed_id", "snapshot_ts", "pos", url.alias("url"))
        .join(used, ["feed_id", "snapshot_ts"]).join(policies, "period_min").filter(F.col("pos") <= F.col("depth"))
    )
    rivals = svc.posted_links.filter(F.col("user_name") != svc.settings.relay_user).groupBy("url").agg(F.min("created_ts").alias("rival_ts"))
    links = requests.groupBy("period_min", "depth", "url").agg(F.min("snapshot_ts").alias("ts"), F.count("*").alias("n")).join(rivals, "url", "left")
    posted, lead = F.col("rival_ts").isNull() | (F.col("rival_ts") > F.col("ts")), F.unix_micros("rival_ts") - F.unix_micros("ts")
    results = links.groupBy("period_min", "depth").agg(
        F.sum("n").alias("n_requests"), F.count_if(posted).alias("n_posted"), F.count_if(lead > 0).alias("n_first"),
        (F.sum(F.when(lead > 0, lead)) / F.count_if(lead > 0).cast("double") / 1_000_000).alias("mean_lead_s"),
    )
    rankings = used.groupBy("period_min").agg(F.count("*").alias("n_snapshots"))
    zero = F.lit(0).cast("bigint")
    return policies.join(rankings, "period_min", "left").join(results, ["period_min", "depth"], "left").select(
        "period_min", "depth", *[F.coalesce(c, zero).alias(c) for c in ["n_snapshots", "n_requests", "n_posted", "n_first"]], "mean_lead_s"
    )


def request_union(svc: Service) -> DataFrame:
    cols = ["request_id", "origin", "ts", "item_id", "skip_dupes"]
    sched = curated(svc.gated)
    return scheduled_requests(sched).select(*cols).unionByName(svc.chat_requests.select(*cols))


def duplicate_override(svc: Service, shared: bool = False) -> DataFrame:
    """Per qualifying reaction: message error, lookup error or forced post."""
    targets = svc.override_targets
    missing = targets.filter(~F.col("message_found")).select(
        "reaction_id", "request_id", "ts", F.lit(None).cast("bigint").alias("item_id"),
        F.lit("error").alias("outcome"), F.lit("message").alias("stage"),
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("bigint").alias("post_id"), "user_id", "channel_id", "message_id",
    )
    looked = svc.chat_shared.filter(F.col("origin") == "override") if shared else svc.decided_overrides
    meta = targets.select("request_id", "reaction_id", "user_id", "channel_id", "message_id")
    forced = looked.join(meta, "request_id").select(
        "reaction_id", "request_id", "ts", "item_id",
        F.when(F.col("found"), F.lit("posted")).otherwise(F.lit("error")).alias("outcome"),
        F.when(~F.col("found"), F.lit("lookup")).alias("stage"),
        "url", "title",
        F.when(F.col("found"), post_id(F.col("request_id"))).alias("post_id"),
        "user_id", "channel_id", "message_id",
    )
    return forced.unionByName(missing)


DUPLICATE_OVERRIDE_COLUMNS = ["reaction_id", "request_id", "ts", "item_id", "outcome", "stage", "url", "title", "post_id"]


def on_demand_posting(svc: Service) -> DataFrame:
    meta = svc.manual.select("request_id", "channel_id", "message_id")
    return svc.decided_manual.join(meta, "request_id").select(
        "request_id", "channel_id", "message_id", "ts", "item_id", "outcome", "url", "title", "post_id", "n_matches"
    )


def duplicate_lists(svc: Service) -> DataFrame:
    return publishing.duplicate_lists(svc.decided_all, svc.posted_links, settings=svc.settings)


def duplicate_cards(svc: Service) -> DataFrame:
    return cards.duplicate_cards(svc.decided_all, svc.posted_links, svc.settings).drop("ts")


def duplicate_report_roundtrip(svc: Service) -> DataFrame:
    c = duplicate_cards(svc)
    recovered = item_ref(F.col("footer_text"), svc.settings)
    marker_ok = F.coalesce(F.col("title").contains(svc.settings.report_marker), F.lit(False))
    return c.select(
        "request_id", "item_id", marker_ok.alias("marker_ok"), recovered.alias("recovered_item"),
        (marker_ok & F.coalesce(recovered == F.col("item_id"), F.lit(False))).alias("ok"),
        F.size("fields").cast("int").alias("n_fields"),
    )


def error_cards(svc: Service, with_polls: bool = True) -> DataFrame:
    """Error cards of rankings, requests and reactions, and of notification polls unless left out."""
    overrides = duplicate_override(svc, shared=True)
    polls = svc.status_polls if with_polls else None
    return cards.error_cards(scheduled_curation_shared(svc), svc.decided_all, overrides, polls, svc.settings)


def scheduled_curation_shared(svc: Service) -> DataFrame:
    """scheduled_curation built from the shared all-origin lookups.

    Scheduled decisions are among scheduled requests only, so they are routed
    separately, but their lookups come from the one shared as-of pass.
    """
    alt = _SharedScheduled(svc)
    return scheduled_curation(alt)


class _SharedScheduled:
    """A Service view whose gate and scheduled decisions reuse shared lookups."""

    def __init__(self, svc: Service):
        self._svc = svc
        self.decoded_sample = svc.decoded_sample
        self.gated = svc.gated_shared
        self.decided_scheduled = publishing.route(svc.scheduled_shared, svc.posted_links, svc.settings)


def outbox_build(svc: Service) -> DataFrame:
    """Every card of all origins' decisions and of the notification polls."""
    from feedrelay.plans.alerts import rising_edges

    alerts = cards.alert_cards(rising_edges(svc.status_polls, svc.settings), svc.settings)
    return outbox_of(svc.decided_all, error_cards(svc), svc, alerts)


def outbox_of(decided: DataFrame, errors: DataFrame, svc: Service, alerts: DataFrame | None = None) -> DataFrame:
    """Cards of the given decisions, errors and alerts."""
    posted = cards.posted_cards(decided, svc.settings)
    duplicates = cards.duplicate_cards(decided, svc.posted_links, svc.settings)
    return cards.outbox(posted, duplicates, errors, alerts, svc.settings)


def chat_user_activity(svc: Service) -> DataFrame:
    curator = svc.settings.curator_id
    manual = svc.decided_all.filter(F.col("origin") == "manual").join(
        svc.manual.select("request_id", F.col("author_id").alias("user_id")), "request_id"
    )

    def n(outcome: str, name: str):
        return F.sum((F.col("outcome") == outcome).cast("bigint")).alias(name)

    m = manual.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_manual"), n("posted", "n_manual_posted"),
        n("duplicate", "n_manual_duplicate"), n("error", "n_manual_error"),
    )
    o = duplicate_override(svc, shared=True).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_override"), n("posted", "n_override_posted")
    )
    zero = F.lit(0).cast("bigint")
    return m.join(o, "user_id", "full").filter(F.col("user_id") != curator).select(
        "user_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in [
            "n_manual", "n_manual_posted", "n_manual_duplicate", "n_manual_error", "n_override", "n_override_posted"
        ]],
    )


def override_audit(svc: Service) -> DataFrame:
    s = svc.settings
    reports = svc.messages.filter("is_report").select("message_id", "channel_id", "author_id", "report_item")
    r = svc.reactions.groupBy("channel_id", "message_id").agg(
        F.count(F.lit(1)).alias("n_reactions"),
        F.sum(((F.col("emoji") == s.skip_emoji) & (F.col("user_id") != s.curator_id)).cast("bigint")).alias("n_skip"),
        F.sum((F.col("user_id") == s.curator_id).cast("bigint")).alias("n_own"),
    )
    posted = duplicate_override(svc).filter(F.col("outcome") == "posted").groupBy("channel_id", "message_id").agg(
        F.count(F.lit(1)).alias("n_override_posted")
    )
    zero = F.lit(0).cast("bigint")
    return reports.join(r, ["channel_id", "message_id"], "left").join(posted, ["channel_id", "message_id"], "left").select(
        "message_id", "channel_id", "author_id", "report_item",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["n_reactions", "n_skip", "n_own", "n_override_posted"]],
    )


def cross_feed_top_overlap(svc: Service) -> DataFrame:
    from feedrelay.functions.times import utc_hour

    top = curated(svc.gated).withColumn("hour_start", utc_hour(F.col("snapshot_ts")))
    g = top.groupBy("hour_start", "item_id").agg(
        F.countDistinct("feed_id").alias("n_feeds"),
        F.array_sort(F.collect_set("feed_id")).alias("feed_ids"),
        F.min("snapshot_ts").alias("first_snapshot_ts"),
    )
    return g.filter(F.col("n_feeds") >= 2)
