"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TABLES = ["feed_snapshots", "story_fetches", "posted_links", "chat_messages", "chat_reactions", "status_polls"]


def duckdb_over(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _epoch_us(value):
    if value is None:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def normalize(value):
    if isinstance(value, dt.datetime):
        return ("ts", _epoch_us(value))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    ts_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    out = []
    for r in rows:
        out.append(tuple(("ts", v) if n in ts_cols and v is not None else normalize(v) for n, v in zip(df.columns, r)))
    return out


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(normalize(v) for v in row) for row in cur.fetchall()]


def diff(spark_df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (columns matched by name), else a short report."""
    names, expected = duck_rows(con, sql)
    missing = [n for n in spark_df.columns if n not in names]
    if missing:
        return f"columns missing from SQL result: {missing}"
    order = [names.index(n) for n in spark_df.columns]
    expected = [tuple(r[i] for i in order) for r in expected]
    got = spark_rows(spark_df)
    a, b = collections.Counter(got), collections.Counter(expected)
    if a == b:
        return None
    extra, lost = a - b, b - a
    return (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"only in Spark ({sum(extra.values())}): {list(extra)[:limit]}; "
        f"only in SQL ({sum(lost.values())}): {list(lost)[:limit]}"
    )
