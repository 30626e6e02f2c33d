"""Shuffles documents into shards with a two-pass external shuffle.

The first pass scatters rows by seeded hashes into buckets that fit in memory,
the second reads each bucket whole, puts it in random order by a Fisher-Yates
shuffle and writes it. A shard is the sequence of its buckets.

The doc_id and the number of shards decide a row's shard: the one whose hash
with the doc_id is the largest. With one more shard, rows therefore move only
into the new one. Null texts count as empty, rows without a doc_id share a
shard, repeated rows are all kept, and an empty table gives no rows. All columns
of the documents are written, those named like a column of the result excepted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from feedrelay.sinks.materialize import new_folder

SHARDS = 8
BUCKET_BYTES = 32 << 20
SEED = 20_240_501


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def shard_of(doc_id: Column, shards: int, seed: int = SEED) -> Column:
    """The shard from 0 to ``shards`` - 1 whose hash with the doc_id is the largest."""
    weights = [F.struct(F.xxhash64(F.lit(seed + k), doc_id).alias("weight"), F.lit(k).alias("shard")) for k in range(shards)]
    return F.greatest(*weights)["shard"]


def _shuffle(key: tuple, bucket: pa.Table, seed: int) -> pa.Table:
    """The rows of one bucket in random order, numbered; a retry gives the same order."""
    shard, number = (part.as_py() for part in key)
    ordered = bucket.sort_by([("row_key", "ascending"), ("doc_id", "ascending")]).drop_columns(["row_key"])
    order = np.random.default_rng([seed, shard, number]).permutation(len(ordered))  # a Fisher-Yates shuffle
    return ordered.take(pa.array(order)).append_column("position", pa.array(np.arange(len(order)), pa.int64()))


def write_shards(
    docs: DataFrame, path: str, shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES, seed: int = SEED
) -> DataFrame:
    """Write ``docs`` to ``path`` in shuffled shards and return what was written.

    Adds ``shard``, ``bucket`` and ``position``, the row's place in its bucket.
    """
    total = docs.agg(F.sum(text_bytes(F.col("text")))).first()[0] or 0
    buckets = -(-total // (shards * bucket_bytes)) or 1
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in {"shard", "bucket", "position", "slot", "row_key"}]
    row_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    scattered = docs.select(
        shard_of(F.col("doc_id"), shards, seed).alias("shard"),
        F.pmod(row_key, F.lit(buckets)).cast("int").alias("bucket"),
        row_key.alias("row_key"),
        *own,
    )
    schema = T.StructType([f for f in scattered.schema if f.name != "row_key"]).add("position", "long")

    def shuffle(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        return _shuffle(key, bucket, seed)

    shuffled = scattered.groupBy("shard", "bucket").applyInArrow(shuffle, schema)
    shuffled.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def with_slots(written: DataFrame) -> DataFrame:
    """Add ``slot``, a row's gapless place in its shard, from its place in its bucket.

    The rows are joined with their buckets' starts, so leave out long columns.
    """
    sizes = written.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    return written.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("first") + F.col("position")).drop("first")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents of ``folder`` in shuffled shards and tell where each one lies."""
    written = write_shards(spark.read.parquet(f"{folder}/documents.parquet"), new_folder(spark, "shards"))
    placed = written.select(
        "doc_id",
        text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "bucket",
        "position",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
    return with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
