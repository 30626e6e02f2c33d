"""Tables that the service writes: post ledger, comments and outbox.

Each table has a key. Writing adds the rows whose key it doesn't hold yet, so a
rerun or replay with the same decisions adds nothing. All three change in one commit.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from feedrelay.sinks.commits import TableSet
from feedrelay.sinks.materialize import scratch_root

LEDGER, COMMENTS, OUTBOX = "posted_links", "comments", "outbox"
KEYS = {LEDGER: "request_id", COMMENTS: "request_id", OUTBOX: "event_key"}
_FIELD = "fields.list.element"
#: A duplicate report can hold many thousand fields. Small row groups, whose size is looked at from the first row on, keep
#: few reports at a time in the memory of writers and readers. Nobody searches by single fields, so no statistics are kept of
#: them, and their few names are left to the compression instead of being looked up in a dictionary one by one.
LONG_ROWS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.size.statistics.enabled": "false",
    **{f"parquet.column.statistics.enabled#{_FIELD}.{part}": "false" for part in ("name", "value", "inline")},
    f"parquet.enable.dictionary#{_FIELD}.name": "false",
    "compression": "zstd",
}


def service_tables(spark: SparkSession, folder: str) -> TableSet:
    return TableSet(spark, folder, KEYS, LONG_ROWS)


def output_folder(spark: SparkSession, job: str, source: str) -> str:
    """Where ``job`` writes without a folder of its own: the same one for each run of a session over ``source``."""
    return f"{scratch_root(spark).rstrip('/')}/outputs/{job}-{hashlib.md5(source.encode()).hexdigest()}"
