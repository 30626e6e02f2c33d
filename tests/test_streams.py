"""Streams equal their batch jobs, and restarts add nothing."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from feedrelay.plans import jobs
from feedrelay.sources.tables import Tables
from feedrelay.streaming import backfill


def _same(a, b):
    cols = b.columns
    return a.select(*cols).exceptAll(b).count() == 0 and b.exceptAll(a.select(*cols)).count() == 0


def _split(src: str, dst_dir: str, name: str, parts: int) -> None:
    """Copy one table into ``parts`` files, in stored order, for multi-batch runs."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = f"{dst_dir}/{name}.parquet/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # streams take files by age


@pytest.fixture()
def split_tables(tmp_path, data_root):
    base = tmp_path / "tables"
    for name in ["status_polls", "chat_reactions", "feed_snapshots", "story_fetches", "posted_links",
                 "chat_messages"]:
        (base / f"{name}.parquet").mkdir(parents=True)
    for name in ["status_polls", "chat_reactions", "story_fetches", "feed_snapshots", "chat_messages"]:
        _split(f"{data_root}/sf0.01/{name}.parquet", str(base), name, 4)
    shutil.copy(f"{data_root}/sf0.01/posted_links.parquet", base / "posted_links.parquet" / "part-000.parquet")
    return str(base)


def test_backfill_resumes(spark, data_root, tmp_path):
    tables = Tables(spark, f"{data_root}/sf0.01")
    out = str(tmp_path / "backfill")
    lo, hi = backfill.snapshot_days(tables)
    partial = backfill.backfill(tables, out, last_day=lo)
    assert partial.count() > 0
    full = backfill.backfill(tables, out, first_day=lo, last_day=hi)
    assert _same(full, jobs.scheduled_curation(spark, f"{data_root}/sf0.01"))
