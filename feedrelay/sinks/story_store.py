"""The story archive kept in buckets: every valid version, and each story's current state.

Stories are dealt into buckets by id. A merge of new fetches rewrites only the
buckets of the stories that it holds, and a lookup reads only those of the stories it
wants. All that a merge changes becomes visible in one commit
(``feedrelay.sinks.commits``); merging the same fetches again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrelay.plans.quarantine import QUARANTINE_COLUMNS, merge_quarantine, story_fetch_copies
from feedrelay.plans.reports import story_current
from feedrelay.sinks.commits import TableSet
from feedrelay.sinks.materialize import new_folder, remove_folder
from feedrelay.sources.schemas import STORY_VERSION_COLUMNS, STORY_VERSION_TYPES

#: Versions written to one file, about. A task holds those of a few files in memory while it looks for repeats.
FILE_ROWS = 25_000


class StoryStore:
    """The archive below ``folder``. The number of buckets is set for good by the first merge: about one for each 100 MB to come."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16):
        self.spark, self.set = spark, TableSet(spark, folder)
        self.buckets = self.set.state()["notes"].get("buckets", buckets)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("item_id"), F.lit(self.buckets)).cast("int")

    def _read(self, table: str, buckets: list[int]) -> DataFrame | None:
        tables = self.set.state()["tables"]
        return self.set.read_folders([name for b in buckets for name in tables.get(f"{table}/{b}", [])])

    def merge(self, fetches: DataFrame, **notes) -> None:
        """Take in archived fetches (item_id, fetched_ts, body)."""
        decoded = new_folder(self.spark, "decoded_fetches")
        story_fetch_copies(fetches).withColumn("bucket", self._bucket()).write.parquet(decoded)
        copies = self.spark.read.parquet(decoded)
        valid = copies.where("valid").select(*STORY_VERSION_COLUMNS, "bucket")
        sizes = {row["bucket"]: row["count"] for row in valid.groupBy("bucket").count().collect()}  # a row for each bucket
        changes: dict[str, list[str]] = {}
        if sizes:
            changes |= self._rewritten("versions", self._with_old(valid, sizes), sizes)
            versions = self.set.read_folders([name for b in sizes for name in changes[f"versions/{b}"]])
            changes |= self._rewritten("current", story_current(versions).withColumn("bucket", self._bucket()), sizes)
        invalid = copies.where(~F.col("valid")).select(*QUARANTINE_COLUMNS)
        changes["quarantine"] = [self.set.write("quarantine", merge_quarantine(self.set.read("quarantine"), invalid))]
        self.set.commit(changes, buckets=self.buckets, **notes)
        remove_folder(self.spark, decoded)

    def _with_old(self, valid: DataFrame, sizes: dict[int, int]) -> DataFrame:
        """New and stored versions of the touched buckets, each once, with large buckets spread over several tasks."""
        old, rows = self._read("versions", list(sizes)), valid
        if old is not None:
            old = old.withColumn("bucket", self._bucket())
            stored = {row["bucket"]: row["count"] for row in old.groupBy("bucket").count().collect()}  # a row for each bucket
            sizes, rows = {b: n + stored.get(b, 0) for b, n in sizes.items()}, valid.unionByName(old)
        files = {b: -(-n // FILE_ROWS) for b, n in sizes.items()}
        of_bucket = F.element_at(F.create_map(*[F.lit(x) for item in files.items() for x in item]), F.col("bucket"))
        part = F.pmod(F.xxhash64("fetched_ts"), of_bucket)
        return rows.withColumn("part", part).repartition(2 * sum(files.values()), "bucket", "part").distinct().drop("part")

    def _rewritten(self, table: str, rows: DataFrame, buckets: dict[int, int]) -> dict[str, list[str]]:
        name = self.set.write(table, rows, by="bucket")
        return {f"{table}/{b}": [f"{name}/bucket={b}"] for b in buckets}

    def versions(self, wanted: DataFrame | None = None) -> DataFrame:
        """All versions, or those of the stories whose item_id is in ``wanted``."""
        if wanted is None:
            rows = self._read("versions", list(range(self.buckets)))
        else:
            wanted = wanted.select("item_id").distinct()
            rows = self._read("versions", [row[0] for row in wanted.select(self._bucket()).distinct().collect()])
            rows = rows and rows.join(wanted, "item_id", "left_semi")
        return self.spark.createDataFrame([], STORY_VERSION_TYPES) if rows is None else rows.select(*STORY_VERSION_COLUMNS)

    def current(self) -> DataFrame:
        """Each story's latest version, first fetch and number of versions."""
        rows = self._read("current", list(range(self.buckets)))
        return story_current(self.versions()) if rows is None else rows

    def quarantine(self) -> DataFrame | None:
        """The fetches that do not decode, with the reason; None before the first merge."""
        return self.set.read("quarantine")
