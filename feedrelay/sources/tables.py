"""Locating and reading the raw tables of one dataset folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedrelay.sources import schemas


@dataclass(frozen=True)
class Tables:
    """The raw tables under ``base``, each read as ``<base>/<name>.parquet``.

    Every read declares its schema, so a missing or retyped column fails at
    analysis time rather than silently changing results.
    """

    spark: SparkSession
    base: str

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.RAW[name]).parquet(self.path(name))

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table read as a file stream.

        A table stored as a folder of files is streamed as is; a table stored
        as one file is streamed from its folder with a file-name filter, since
        file stream sources read folders.
        """
        reader = self.spark.readStream.schema(schemas.RAW[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        path = self.path(name)
        if self._is_dir(path):
            return reader.parquet(path)
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(self.base)

    def _is_dir(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()

    def feed_snapshots(self) -> DataFrame:
        return self.read("feed_snapshots")

    def story_fetches(self) -> DataFrame:
        return self.read("story_fetches")

    def posted_links(self) -> DataFrame:
        return self.read("posted_links")

    def chat_messages(self) -> DataFrame:
        return self.read("chat_messages")

    def chat_reactions(self) -> DataFrame:
        return self.read("chat_reactions")

    def status_polls(self) -> DataFrame:
        return self.read("status_polls")
