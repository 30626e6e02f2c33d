"""Everything the service sends to chat: posted cards, duplicate reports,
error cards and alerts, plus the attribution comment under each new post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrelay.config import DEFAULTS, Settings
from feedrelay.functions.age import listed_age, relative_age
from feedrelay.functions.cards import CARD_COLUMNS, CARD_TIME_TEXT, card, field, no_fields
from feedrelay.functions.links import item_link, post_link, user_link
from feedrelay.functions.times import epoch_seconds, utc_format
from feedrelay.plans.curation import hour_key
from feedrelay.plans.publishing import reported_duplicates


def posted_cards(decided: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One card per posted request: full story title, post link, request time."""
    posted = decided.filter(F.col("outcome") == "posted")
    return posted.select(
        "request_id",
        "post_id",
        "ts",
        *card(
            title=F.col("version.title"),
            url=post_link(F.col("post_id"), settings),
            color=settings.card_color,
            timestamp=utc_format(F.col("ts"), CARD_TIME_TEXT),
            footer_text=F.lit(settings.dest_name),
            footer_icon=F.lit(settings.dest_icon),
        ),
    )


def attribution_comments(decided: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The comment under each new post, crediting the source story."""
    v = F.col("version")
    age = relative_age(epoch_seconds(F.col("ts")) - v["created_s"])
    text = F.concat(
        F.lit("This link was posted by ["),
        v["author"],
        F.lit("]("),
        user_link(v["author"], settings),
        F.lit(") "),
        age,
        F.lit(f" on [{settings.source_name}]("),
        item_link(F.col("item_id"), settings),
        F.lit("). It received "),
        v["score"].cast("string"),
        F.lit(" points and "),
        v["n_comments"].cast("string"),
        F.lit(" comments."),
    )
    return decided.filter(F.col("outcome") == "posted").select("post_id", "request_id", text.alias("text"))


def duplicate_cards(decided: DataFrame, ledger: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One report per reported duplicate, seven fields per colliding post.

    The title carries the report marker and the footer the item's permalink,
    which is what the override job reads back. Only the post's age differs from
    report to report, and seldom between reports that follow each other: the fields
    are made once for all of these, and the age is worded anew only where it changes.
    """
    created_s = epoch_seconds(F.col("created_ts"))
    first_age, last_age = (relative_age(F.col(s) - created_s) for s in ("first_s", "last_s"))
    made = F.array(
        field("Title", F.col("title"), False),
        field("Id", post_link(F.col("post_id"), settings), True),
        field("Url", F.col("url"), True),
        field("User", F.col("user_name"), True),
        field("Created", first_age, True),
        field("Sats", F.col("sats"), True),
        field("Comments", F.col("n_comments"), True),
    )
    entry = F.struct(F.when(first_age != last_age, created_s).alias("changing_s"), made.alias("fields"))

    def fields(m):
        request_s, made = F.col("request_s"), m["fields"]
        age = field("Created", listed_age(request_s - m["changing_s"]), True)
        same = m["changing_s"].isNull() & request_s.isNotNull()
        return F.when(same, made).otherwise(F.concat(F.slice(made, 1, 4), F.array(age), F.slice(made, 6, 2)))

    reports = reported_duplicates(decided, ledger, entry, settings=settings, shown=fields)
    return reports.select(
        "request_id",
        "item_id",
        "ts",
        *card(
            title=F.concat(F.col("n_matches").cast("string"), F.lit(f" {settings.report_marker} "), F.col("url"), F.lit(":")),
            color=settings.card_color,
            footer_text=item_link(F.col("item_id"), settings),
            footer_icon=F.lit(settings.source_icon),
            fields=F.flatten("matches"),
        ),
    )


ERROR_COLUMNS = ["event_key", "stage", "ts", "title", "color", "description"]


def _error_rows(rows: DataFrame, key, stage, description, settings: Settings) -> DataFrame:
    return rows.select(
        F.concat(F.lit("error:"), key).alias("event_key"),
        stage.alias("stage"),
        "ts",
        F.lit("Error").alias("title"),
        F.lit(settings.error_color).cast("int").alias("color"),
        description.alias("description"),
    )


def error_cards(
    scheduled: DataFrame | None,
    decided: DataFrame,
    override_rows: DataFrame | None,
    polls: DataFrame | None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """The dead-letter view: one card per failure anywhere in the service.

    scheduled: scheduled_curation rows; decided: all-origin decisions (only
    manual and override errors are cards here, scheduled lookup errors come
    from scheduled); override_rows: duplicate_override rows; polls: raw polls.
    """
    parts = [] if scheduled is None else [_scheduled_errors(scheduled, settings)]
    req = decided.filter((F.col("outcome") == "error") & (F.col("origin") != "scheduled"))
    req_text = F.concat(
        F.lit("error looking up story (id="), F.col("item_id").cast("string"), F.lit(") for "), F.col("request_id")
    )
    parts.append(_error_rows(req, F.col("request_id"), F.lit("lookup"), req_text, settings))
    if override_rows is not None:
        parts.append(_message_errors(override_rows, settings))
    if polls is not None:
        failed = polls.filter(F.col("error").isNotNull())
        poll_text = F.concat(F.lit("error checking notifications: "), F.col("error"))
        parts.append(_error_rows(failed, F.col("poll_id").cast("string"), F.lit("poll"), poll_text, settings))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _scheduled_errors(scheduled: DataFrame, settings: Settings) -> DataFrame:
    sched = scheduled.filter(F.col("outcome") == "error").withColumn("ts", F.col("snapshot_ts"))
    sched_text = F.when(
        F.col("stage") == "decode",
        F.concat(F.lit("error decoding ranking of feed "), F.col("feed_id"), F.lit(" at "),
                 utc_format(F.col("snapshot_ts"), "yyyy-MM-dd HH:mm:ss.SSSSSS")),
    ).otherwise(
        F.concat(F.lit("error looking up story (id="), F.col("item_id").cast("string"),
                 F.lit(") on the front page of feed "), F.col("feed_id"))
    )
    return _error_rows(sched, hour_key(F.col("feed_id"), F.col("hour_start")), F.col("stage"), sched_text, settings)


def _message_errors(override_rows: DataFrame, settings: Settings) -> DataFrame:
    msg = override_rows.filter(F.col("stage") == "message")
    msg_text = F.concat(
        F.lit("error fetching message "), F.col("message_id"), F.lit(" in channel "), F.col("channel_id"),
        F.lit(" for reaction "), F.col("reaction_id"),
    )
    return _error_rows(msg, F.col("reaction_id"), F.lit("message"), msg_text, settings)


def alert_cards(edges: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rising edges as alert cards and failed polls as error cards."""
    is_alert = F.col("kind") == "alert"
    return edges.select(
        "poll_id",
        "account_id",
        "ts",
        "kind",
        *card(
            title=F.when(is_alert, F.lit(settings.alert_title)).otherwise(F.lit("Error")),
            url=F.when(is_alert, F.lit(settings.alert_url)),
            description=F.when(~is_alert, F.col("error")),
            color=F.when(is_alert, F.lit(settings.card_color)).otherwise(F.lit(settings.error_color)),
            timestamp=F.when(is_alert, utc_format(F.col("ts"), CARD_TIME_TEXT)),
            footer_text=F.when(is_alert, F.lit(settings.dest_name)),
            footer_icon=F.when(is_alert, F.lit(settings.dest_notify_icon)),
        ),
    )


def keyed_alerts(cards: DataFrame) -> DataFrame:
    """``alert_cards`` rows as the outbox keeps them, by '<kind>:<poll_id>'."""
    return cards.select(F.concat("kind", F.lit(":"), F.col("poll_id").cast("string")).alias("event_key"), "kind", "ts", *CARD_COLUMNS)


OUTBOX_COLUMNS = ["event_key", "kind", "ts"] + CARD_COLUMNS


def outbox(
    posted: DataFrame,
    duplicates: DataFrame,
    errors: DataFrame,
    alerts: DataFrame | None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Every card in one table keyed by '<kind>:<source key>'.

    posted: posted_cards; duplicates: duplicate_cards;
    errors: error_cards; alerts: alert_cards (alert rows are taken from it).
    """
    p = posted.select(F.concat(F.lit("posted:"), F.col("request_id")).alias("event_key"),
                      F.lit("posted").alias("kind"), "ts", *CARD_COLUMNS)
    d = duplicates.select(F.concat(F.lit("duplicate:"), F.col("request_id")).alias("event_key"),
                          F.lit("duplicate").alias("kind"), "ts", *CARD_COLUMNS)
    e = errors.select(
        "event_key", F.lit("error").alias("kind"), "ts",
        *card(title=F.col("title"), description=F.col("description"), color=F.col("color"), fields=no_fields()),
    )
    out = p.unionByName(d).unionByName(e)
    if alerts is None:
        return out
    a = alerts.filter(F.col("kind") == "alert").select(
        F.concat(F.lit("alert:"), F.col("poll_id").cast("string")).alias("event_key"),
        F.lit("alert").alias("kind"), "ts", *CARD_COLUMNS,
    )
    return out.unionByName(a)
