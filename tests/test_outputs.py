"""The tables that jobs write: their rows, and that a second or broken run adds nothing."""

import pytest
from pyspark.sql import functions as F

from feedrelay.functions.times import utc_format
from feedrelay.plans import jobs
from feedrelay.plans.quarantine import merge_quarantine
from feedrelay.sinks.commits import TableSet
from feedrelay.sinks.outputs import COMMENTS, LEDGER, OUTBOX, service_tables
from feedrelay.sinks.story_store import StoryStore
from feedrelay.sources.tables import Tables


def keys(tables: TableSet, table: str, key: str) -> list:
    return sorted(row[0] for row in tables.read(table).select(key).collect())


@pytest.mark.parametrize("job", [jobs.publish_all_origins, jobs.scheduled_curation, jobs.on_demand_posting, jobs.duplicate_override])
def test_publishing_twice_writes_once(spark, data_root, tmp_path, job):
    posted = sorted(r["post_id"] for r in job(spark, f"{data_root}/sf0.001", str(tmp_path)).where("outcome = 'posted'").collect())
    tables = service_tables(spark, str(tmp_path))
    first = {t: keys(tables, t, key) for t, key in [(LEDGER, "post_id"), (COMMENTS, "post_id"), (OUTBOX, "event_key")]}
    assert first[LEDGER] == first[COMMENTS] == posted
    assert len(set(first[OUTBOX])) == len(first[OUTBOX]) >= len(posted)
    job(spark, f"{data_root}/sf0.001", str(tmp_path))
    assert first == {t: keys(tables, t, key) for t, key in [(LEDGER, "post_id"), (COMMENTS, "post_id"), (OUTBOX, "event_key")]}


def test_a_run_that_stops_between_two_tables_shows_nothing(spark, data_root, tmp_path, monkeypatch):
    write = TableSet.write

    def stopping(self, table, rows, by=None):
        if table == OUTBOX:
            raise KeyboardInterrupt
        return write(self, table, rows, by)

    monkeypatch.setattr(TableSet, "write", stopping)
    with pytest.raises(KeyboardInterrupt):
        jobs.service_run_reconciliation(spark, f"{data_root}/sf0.001", str(tmp_path))
    assert service_tables(spark, str(tmp_path)).read(LEDGER) is None
    monkeypatch.undo()
    for _ in range(2):
        rows = jobs.service_run_reconciliation(spark, f"{data_root}/sf0.001", str(tmp_path)).collect()
        assert rows and all(row["ok"] for row in rows)


def test_reconciliation_names_what_is_missing(spark, data_root, tmp_path):
    jobs.publish_all_origins(spark, f"{data_root}/sf0.001", str(tmp_path))
    tables = service_tables(spark, str(tmp_path))
    lost = tables.read(COMMENTS).select(F.min("request_id")).first()[0]
    tables.replace({COMMENTS: tables.read(COMMENTS).where(F.col("request_id") != lost)})
    # The next run writes the lost comment again and nothing else.
    before = tables.read(OUTBOX).count()
    assert jobs.service_run_reconciliation(spark, f"{data_root}/sf0.001", str(tmp_path)).where("not ok").count() == 0
    assert tables.read(OUTBOX).count() == before


def test_a_request_that_the_ledger_knows_is_not_posted_again(spark, data_root, tmp_path):
    """The ledger here is that of the test data with one more row, made up for the test."""
    source = tmp_path / "tables"
    for name in ["feed_snapshots", "story_fetches", "chat_messages", "chat_reactions"]:
        (source / f"{name}.parquet").parent.mkdir(exist_ok=True)
        (source / f"{name}.parquet").symlink_to(f"{data_root}/sf0.001/{name}.parquet")
    old = jobs.publish_all_origins(spark, f"{data_root}/sf0.001", str(tmp_path / "a")).where("outcome = 'posted' and skip_dupes").first()
    ledger = Tables(spark, f"{data_root}/sf0.001").posted_links()
    known = ledger.limit(1).withColumns({"post_id": F.lit(1).cast("bigint"), "url": F.lit("x"), "request_id": F.lit(old["request_id"])})
    ledger.unionByName(known).write.parquet(str(source / "posted_links.parquet"))
    rows = jobs.service_run_reconciliation(spark, str(source), str(tmp_path / "b"))
    assert rows.where("not ok").count() == 0
    assert rows.where(F.col("request_id") == old["request_id"]).first()["n_posts"] == 0
    assert jobs.ledger_upsert(spark, str(source)).where(F.col("request_id") == old["request_id"]).count() == 1


def test_quarantine_by_content(spark, data_root, tmp_path):
    for _ in range(2):
        rows = jobs.body_quarantine(spark, f"{data_root}/sf0.01", str(tmp_path))
        per_day = rows.groupBy("source", F.to_date("ts").alias("day")).agg(F.sum("n_copies").alias("n")).collect()
        summary = jobs.ingest_quarantine_summary(spark, f"{data_root}/sf0.01").where("n_invalid > 0").collect()
        assert {tuple(r) for r in per_day} == {(r["source"], r["day"], r["n_invalid"]) for r in summary}
        assert rows.where("reason is null or reason = ''").count() == 0


def test_quarantine_tells_null_from_empty(spark):
    schema = "source string, ref string, ts timestamp, body string, n_copies bigint, reason string"
    one = spark.createDataFrame([("a", "1", None, None, 2, "null body"), ("a", "1", None, "", 1, "empty body")], schema)
    more = spark.createDataFrame([("a", "1", None, None, 3, "null body"), ("a", "2", None, None, 1, "null body")], schema)
    merged = merge_quarantine(one, more).select("ref", "body", "n_copies").collect()
    assert {tuple(r) for r in merged} == {("1", None, 3), ("1", "", 1), ("2", None, 1)}


def test_merges_rewrite_only_the_buckets_they_touch(spark, data_root, tmp_path):
    fetches = Tables(spark, f"{data_root}/sf0.01").story_fetches()
    middle = fetches.select(F.percentile_approx("fetched_ts", 0.5)).first()[0]
    store = StoryStore(spark, str(tmp_path), buckets=8)
    store.merge(fetches.where(F.col("fetched_ts") > middle))
    store.merge(fetches.where(F.col("fetched_ts") <= middle))  # late, older fetches
    whole = jobs.story_current(spark, f"{data_root}/sf0.01")
    assert store.current().select(whole.columns).exceptAll(whole).count() == 0 and store.current().count() == whole.count()

    before = store.set.state()["tables"]
    one = fetches.where("item_id = 39999871")
    store.merge(one)
    after = store.set.state()["tables"]
    assert sum(before[name] != after[name] for name in before if name.startswith("versions/")) == 1
    assert store.current().select(whole.columns).exceptAll(whole).count() == 0
    read = {file.split("bucket=")[1].split("/")[0] for file in store.versions(one).inputFiles() if "bucket=" in file}
    assert len(read) == 1
    assert {row[0] for row in store.versions(one).select("item_id").distinct().collect()} == {39999871}


def test_store_of_nothing(spark, tmp_path):
    store = StoryStore(spark, str(tmp_path))
    store.merge(spark.createDataFrame([(1, None, "x")], "item_id bigint, fetched_ts timestamp, body string"))
    assert store.current().count() == store.versions().count() == 0
    assert store.quarantine().count() == 1


def test_utc_text_in_a_zone_that_repeats_an_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.timestamp_micros(F.lit(1793512800_000_007))
        row = spark.range(1).select(utc_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"), utc_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2026-11-01 06:00:00.000007", "2026-11-01T06:00:00Z")
