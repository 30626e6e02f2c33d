"""Deciding requests against the ledger and each other, and what posting adds.

A request is looked up as of its time; its effective URL and fitted title come
from that version; ``feedrelay.operators.routing.decide`` gives the outcome.
Posted requests become ledger rows, attribution comments and cards;
duplicates of manual requests become duplicate reports.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrelay.config import DEFAULTS, Settings
from feedrelay.functions.ids import post_id
from feedrelay.functions.links import effective_url
from feedrelay.functions.times import epoch_seconds, time_bucket
from feedrelay.functions.titles import fit_title
from feedrelay.operators.prefix import Running, running
from feedrelay.operators.routing import decide
from feedrelay.plans.curation import lookup_versions

PUBLISH_COLUMNS = [
    "request_id",
    "origin",
    "ts",
    "item_id",
    "skip_dupes",
    "outcome",
    "url",
    "title",
    "post_id",
    "n_matches",
]


def with_request_story(requests: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """From the ``version`` struct: found, effective url and fitted title."""
    v = F.col("version")
    return requests.withColumns(
        {
            "found": v.isNotNull(),
            "url": F.when(v.isNotNull(), effective_url(v["url"], F.col("item_id"), settings)),
            "title": F.when(v.isNotNull(), fit_title(v["title"], settings.title_budget_bytes)),
        }
    )


def look_up_requests(requests: DataFrame, versions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Requests with their story version as of the request time."""
    return with_request_story(lookup_versions(requests, "ts", versions, settings), settings)


def route(looked_up: DataFrame, ledger: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Decide looked-up requests together; adds outcome, counts and post_id."""
    decided = decide(looked_up, ledger, settings.bucket_seconds)
    return decided.withColumn(
        "post_id", F.when(F.col("outcome") == "posted", post_id(F.col("request_id")))
    )


def publish_rows(decided: DataFrame) -> DataFrame:
    """The publish result columns; url and title are null on error."""
    return decided.select(*PUBLISH_COLUMNS)


def new_ledger_rows(decided: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The ledger rows that posted requests add."""
    return decided.filter(F.col("outcome") == "posted").select(
        "post_id",
        "url",
        "title",
        F.lit(settings.category).alias("category"),
        F.lit(settings.relay_user).alias("user_name"),
        F.col("ts").alias("created_ts"),
        F.lit(0).cast("bigint").alias("sats"),
        F.lit(0).cast("bigint").alias("n_comments"),
        "request_id",
    )


def ledger_upsert(ledger: DataFrame, additions: DataFrame) -> DataFrame:
    """The ledger plus additions whose request_id it does not hold yet.

    Keyed by request: merging the same additions into the result again
    changes nothing, so a replay or rerun adds no post.
    """
    known = ledger.filter(F.col("request_id").isNotNull()).select("request_id").distinct()
    fresh = additions.join(known, "request_id", "left_anti")
    return ledger.unionByName(fresh.select(*ledger.columns))


MATCH_COLUMNS = [
    "request_id",
    "post_id",
    "url",
    "title",
    "user_name",
    "created_ts",
    "sats",
    "n_comments",
    "from_ledger",
]


def duplicate_matches(
    decided: DataFrame, ledger: DataFrame, origin: str = "manual", settings: Settings = DEFAULTS
) -> DataFrame:
    """Every post that a reported duplicate request collides with.

    The posts of a URL are dealt out to several tasks, each of which meets all reports of
    that URL, so that the pairs of a URL with many of both are made side by side.
    """
    reports = _reported(decided, origin).select("request_id", "url", "earlier_posts")
    posts = _colliding_posts(decided, ledger, reports, settings).withColumn("part", _part("post_id", decided))
    copies = _copied_to_parts(reports, posts)
    return _join_spread(copies, posts).where(_is_match(F.col("post_seq"))).withColumn(
        "from_ledger", F.col("post_seq").isNull()
    ).select(*MATCH_COLUMNS)


def _reported(decided: DataFrame, origin: str) -> DataFrame:
    return decided.filter((F.col("outcome") == "duplicate") & (F.col("origin") == origin))


def _colliding_posts(decided: DataFrame, ledger: DataFrame, reports: DataFrame, settings: Settings) -> DataFrame:
    """Posts of the reported URLs, see ``_all_posts``."""
    return _all_posts(decided, ledger, settings).join(reports.select("url").distinct(), "url", "left_semi")


def _all_posts(decided: DataFrame, ledger: DataFrame, settings: Settings) -> DataFrame:
    """The posts of the ledger, and this run's with their ``post_seq``."""
    return ledger.select(*DUPE_RECORD).unionByName(_numbered_posts(decided, settings), allowMissingColumns=True)


def _is_match(post_seq: Column) -> Column:
    """A post of the ledger, or one that this run made before the request."""
    return post_seq.isNull() | (post_seq <= F.col("earlier_posts"))


def _tasks(df: DataFrame) -> int:
    """Over how many tasks the work for one URL is spread: several for each core, as a writer holds up to 100 rows
    before it looks at their size, and the report of a URL with many posts is a long row."""
    return 12 * df.sparkSession.sparkContext.defaultParallelism


def _part(key: str, df: DataFrame) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_tasks(df)))


def _copied_to_parts(rows: DataFrame, dealt: DataFrame) -> DataFrame:
    """Each row once for every part into which ``dealt`` puts rows of the same URL."""
    parts = dealt.groupBy("url").agg(F.collect_set("part").alias("parts"))
    return rows.join(parts, "url").withColumn("part", F.explode("parts")).drop("parts")


def _join_spread(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on (url, part). Both sides are small next to what they make, so Spark would
    otherwise put many parts into one task; either side may still be broadcast."""
    sides = [side.repartition(_tasks(left), "url", "part") for side in (left, right)]
    return sides[0].join(sides[1], ["url", "part"])


def _numbered_posts(decided: DataFrame, settings: Settings) -> DataFrame:
    """The run's posts as ledger records, numbered within their URL in the order in which they were made."""
    return running(
        decided.filter(F.col("outcome") == "posted"),
        keys=["url"],
        order=[F.col("ts"), F.col("request_id")],
        bucket=time_bucket(F.col("ts"), settings.bucket_seconds),
        specs=[Running("post_seq", "sum", F.lit(1).cast("bigint"))],
        include_current=True,
    ).select(
        "url",
        "post_seq",
        "post_id",
        "title",
        F.lit(settings.relay_user).alias("user_name"),
        F.col("ts").alias("created_ts"),
        F.lit(0).cast("bigint").alias("sats"),
        F.lit(0).cast("bigint").alias("n_comments"),
    )


DUPE_RECORD = ["post_id", "url", "title", "user_name", "created_ts", "sats", "n_comments"]

#: So many reports of a URL, one after the other in time, share a list of its posts.
REPORTS_TOGETHER = 50


def reported_duplicates(
    decided: DataFrame,
    ledger: DataFrame,
    entry: Column,
    origin: str = "manual",
    settings: Settings = DEFAULTS,
    shown: Callable[[Column], Column] = lambda entry: entry,
) -> DataFrame:
    """Per reported duplicate, its number of matches and, in the array ``matches``, what is ``shown`` of each, ordered by (created_ts, post_id).

    The reports of a URL are dealt out in groups that follow each other in time, so a URL with many reports and
    posts is not left to one task. All reports of a group take their matches from one sorted list of the URL's posts.
    ``entry`` is made once for each post and group, from the columns of ``DUPE_RECORD`` and the times in seconds of the
    group's first and last report, ``first_s`` and ``last_s``; ``shown`` makes of it, and of the report's own
    time ``request_s``, what differs within the group.
    """
    reports = _reported(decided, origin).select("request_id", "item_id", "url", "ts", "earlier_posts")
    numbered = running(
        reports,
        keys=["url"],
        order=[F.col("ts"), F.col("request_id")],
        bucket=time_bucket(F.col("ts"), settings.bucket_seconds),
        specs=[Running("nth", "sum", F.lit(1).cast("bigint"))],
    )
    dealt = numbered.withColumns({"part": F.floor(F.col("nth") / REPORTS_TOGETHER), "request_s": epoch_seconds(F.col("ts"))})
    groups = dealt.groupBy("url", "part").agg(F.min("request_s").alias("first_s"), F.max("request_s").alias("last_s"))
    posts = _all_posts(decided, ledger, settings).join(groups, "url").repartition(_tasks(decided), "url", "part")
    listed = F.struct("created_ts", "post_id", "post_seq", entry.alias("entry"))
    lists = posts.groupBy("url", "part").agg(
        F.sort_array(F.collect_list(listed)).alias("posts"), F.count_if(F.col("post_seq").isNull()).alias("n_held")
    )
    met = F.filter("posts", lambda p: _is_match(p["post_seq"]))
    return dealt.repartition(_tasks(decided), "url", "part").join(lists, ["url", "part"]).select(
        "request_id", "item_id", "url", "ts", (F.col("n_held") + F.col("earlier_posts")).alias("n_matches"),
        F.transform(met, lambda p: shown(p["entry"])).alias("matches"),
    )


def duplicate_lists(
    decided: DataFrame, ledger: DataFrame, origin: str = "manual", settings: Settings = DEFAULTS
) -> DataFrame:
    """Per reported duplicate: n_matches and its matches ordered by (created_ts, post_id)."""
    return reported_duplicates(decided, ledger, F.struct(*DUPE_RECORD), origin, settings).select(
        "request_id", "item_id", "url", "n_matches", F.col("matches").alias("dupes"), "ts"
    )
