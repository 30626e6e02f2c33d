"""Deciding posting requests as a sequential check-then-post loop would.

Taken in (ts, request_id) order, a loop posts a forced request, rejects an
ordinary request whose URL is in the ledger or was posted earlier, and posts
the rest. Only the first request of a URL can be an ordinary post (every later
one sees it), so the loop reduces to a set rule:

    posted = skip_dupes OR (url_rank = 1 AND ledger_matches = 0)

with url_rank the request's rank within its URL. The running counts behind it
come from ``feedrelay.operators.prefix``, so a hot URL is split by time bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrelay.functions.times import time_bucket
from feedrelay.operators.prefix import Running, running


def ledger_url_counts(ledger: DataFrame) -> DataFrame:
    """Posts per exact URL in the ledger; null URLs match nothing."""
    return ledger.filter(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("ledger_matches"))


def rank_within_url(found: DataFrame, bucket_seconds: int) -> DataFrame:
    """Add url_rank, forced_before_n and first_forced to found requests.

    found needs request_id, ts, skip_dupes and url. first_forced is the
    skip_dupes flag of the URL's first request (null for that request itself).
    """
    ranked = running(
        found,
        keys=["url"],
        order=[F.col("ts"), F.col("request_id")],
        bucket=time_bucket(F.col("ts"), bucket_seconds),
        specs=[
            Running("n_before", "sum", F.lit(1).cast("bigint")),
            Running("forced_before_n", "sum", F.col("skip_dupes").cast("bigint")),
            Running("first", "min", F.struct(F.col("ts"), F.col("request_id"), F.col("skip_dupes"))),
        ],
    )
    return ranked.withColumn("url_rank", F.col("n_before") + 1).withColumn(
        "first_forced", F.col("first.skip_dupes")
    ).drop("n_before", "first")


def decide(looked_up: DataFrame, ledger: DataFrame, bucket_seconds: int) -> DataFrame:
    """Outcome per request: 'error' (no version found), 'posted' or 'duplicate'.

    looked_up needs request_id, ts, skip_dupes, found and url (effective URL,
    null when not found). Adds outcome, url_rank, forced_before,
    ledger_matches, earlier_posts and n_matches; the counts are null on error.
    """
    ok = looked_up.filter(F.col("found"))
    ranked = rank_within_url(ok, bucket_seconds).join(ledger_url_counts(ledger), "url", "left")
    ledger_n = F.coalesce(F.col("ledger_matches"), F.lit(0).cast("bigint"))
    first_was_posted = (F.col("url_rank") > 1) & ~F.col("first_forced") & (ledger_n == 0)
    earlier = F.col("forced_before_n") + F.when(first_was_posted, F.lit(1)).otherwise(F.lit(0))
    posted = F.col("skip_dupes") | ((F.col("url_rank") == 1) & (ledger_n == 0))
    decided = ranked.withColumns(
        {
            "ledger_matches": ledger_n,
            "earlier_posts": earlier.cast("bigint"),
            "forced_before": F.col("forced_before_n") > 0,
            "outcome": F.when(posted, F.lit("posted")).otherwise(F.lit("duplicate")),
        }
    ).withColumn(
        "n_matches",
        F.when(F.col("outcome") == "duplicate", F.col("ledger_matches") + F.col("earlier_posts")),
    ).drop("forced_before_n", "first_forced")
    failed = looked_up.filter(~F.col("found")).withColumns(
        {
            "url_rank": F.lit(None).cast("bigint"),
            "forced_before": F.lit(None).cast("boolean"),
            "ledger_matches": F.lit(None).cast("bigint"),
            "earlier_posts": F.lit(None).cast("bigint"),
            "outcome": F.lit("error"),
            "n_matches": F.lit(None).cast("bigint"),
        }
    )
    return decided.unionByName(failed)
