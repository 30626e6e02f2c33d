"""Laws the jobs must keep on real tables: cards read back, titles fit,
compaction keeps lookups, ledger merges are idempotent, repartitioning changes
nothing."""

import pytest
from pyspark.sql import functions as F

from feedrelay.plans import jobs, publishing, reports
from feedrelay.plans.service import Service
from feedrelay.sources.tables import Tables


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_duplicate_reports_read_back(spark, sf):
    rows = jobs.duplicate_report_roundtrip(spark, sf)
    assert rows.count() > 0
    assert rows.filter(~F.col("ok")).count() == 0
    lists = jobs.duplicate_lists(spark, sf)
    joined = rows.join(lists, "request_id")
    assert joined.filter(F.col("n_fields") != 7 * F.col("n_matches")).count() == 0


def test_duplicate_match_counts(spark, sf):
    matches = jobs.duplicate_matches(spark, sf).groupBy("request_id").count()
    decided = jobs.publish_all_origins(spark, sf).filter("outcome = 'duplicate' AND origin = 'manual'")
    j = decided.join(matches, "request_id", "left")
    assert j.filter(F.coalesce(F.col("count"), F.lit(0)) != F.col("n_matches")).count() == 0


def test_fitted_titles_obey_the_budget(spark, sf):
    rows = jobs.fit_titles(spark, sf)
    assert rows.filter((F.col("bytes_out") > 80) | ~F.col("title").startswith(F.col("fitted_title"))).count() == 0


def test_compaction_keeps_lookups(spark, sf):
    svc = Service(Tables(spark, sf))
    compacted = reports.story_fetch_compaction(svc.versions)
    for t in ["2026-03-02 12:00:00", "2026-03-03 18:30:00", "2026-03-10 00:00:00"]:
        at = F.to_timestamp(F.lit(t))
        a = reports.stories_as_of(svc.versions, at).drop("fetched_ts")
        b = reports.stories_as_of(compacted, at).drop("fetched_ts")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ledger_upsert_is_idempotent(spark, sf):
    svc = Service(Tables(spark, sf))
    additions = publishing.new_ledger_rows(svc.decided_all)
    once = publishing.ledger_upsert(svc.posted_links, additions)
    twice = publishing.ledger_upsert(once, additions)
    assert once.count() == svc.posted_links.count() + additions.count()
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_repartitioning_changes_no_decision(spark, sf):
    base = jobs.publish_all_origins(spark, sf)
    tables = Tables(spark, sf)
    shuffled = Service(tables)
    shuffled.__dict__["chat_messages"] = tables.chat_messages().repartition(5)
    shuffled.__dict__["feed_snapshots"] = tables.feed_snapshots().repartition(3)
    other = publishing.publish_rows(shuffled.decided_all)
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
