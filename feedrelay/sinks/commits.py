"""Tables whose changes become visible together.

A folder holds several tables and a log of commits. Each commit names the data folders that
make up every table from then on. Writers first write new data folders and then
add one commit, so a reader sees all changes of a run or none, and what a run left that
stopped half-way is never read. One writer at a time may change a folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrelay.sinks.materialize import file_system


class TableSet:
    """The tables below ``folder``. ``keys`` gives the column by which rows of a table are told apart,
    ``options`` those of the Parquet writer."""

    def __init__(self, spark: SparkSession, folder: str, keys: dict[str, str] | None = None, options: dict[str, str] | None = None):
        self.spark, self.folder, self.keys, self.options = spark, folder.rstrip("/"), keys or {}, options or {}
        self._log = f"{self.folder}/commits"

    def _numbers(self) -> list[int]:
        files, log = file_system(self.spark, self._log)
        if not files.exists(log):
            return []
        names = [status.getPath().getName() for status in files.listStatus(log)]
        return sorted(int(name.removesuffix(".json")) for name in names if name.removesuffix(".json").isdigit())

    def state(self) -> dict:
        """The last commit: ``tables`` (each one's data folders) and ``notes`` of the writers."""
        numbers = self._numbers()
        if not numbers:
            return {"tables": {}, "notes": {}}
        return json.loads(self.spark.read.text(f"{self._log}/{numbers[-1]:012d}.json", wholetext=True).first()[0])

    def read(self, table: str) -> DataFrame | None:
        """The table as last committed; None if nothing was ever written to it."""
        return self.read_folders(self.state()["tables"].get(table, []))

    def read_folders(self, folders: list[str]) -> DataFrame | None:
        return self.spark.read.parquet(*[f"{self.folder}/{name}" for name in folders]) if folders else None

    def write(self, table: str, rows: DataFrame, by: str | None = None) -> str:
        """Write a new data folder, which no reader sees yet; ``by`` names a column that divides it into folders."""
        name = f"{table}/run={uuid.uuid4().hex}"
        writer = rows.write.options(**self.options)
        (writer.partitionBy(by) if by else writer).parquet(f"{self.folder}/{name}")
        return name

    def commit(self, tables: dict[str, list[str]], **notes) -> None:
        """Let the named tables consist of these data folders and change the given notes; all others stay as they are."""
        number, before = (self._numbers() or [0])[-1] + 1, self.state()
        record = json.dumps({"tables": before["tables"] | tables, "notes": before["notes"] | notes})
        files, final = file_system(self.spark, f"{self._log}/{number:012d}.json")
        _, draft = file_system(self.spark, f"{self._log}/.{uuid.uuid4().hex}")
        stream = files.create(draft, False)
        stream.write(bytearray(record.encode()))
        stream.close()
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"another writer changed {self.folder}")

    def add(self, tables: dict[str, DataFrame], **notes) -> None:
        """Add to each table the rows whose key it doesn't hold yet, all in one commit. Keys are unique within the rows."""
        before, after = self.state()["tables"], {}  # the rows may be read from these tables
        for table, rows in tables.items():
            held = self.read_folders(before.get(table, []))
            if held is not None and table in self.keys:
                rows = rows.join(held.select(self.keys[table]), self.keys[table], "left_anti").select(rows.columns)
            after[table] = [*before.get(table, []), self.write(table, rows)]
        self.commit(after, **notes)

    def replace(self, tables: dict[str, DataFrame], **notes) -> None:
        """Let each table consist of the given rows, which may be read from these tables."""
        self.commit({table: [self.write(table, rows)] for table, rows in tables.items()}, **notes)


def without_known(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """``rows`` without those whose ``key`` is in ``known``; a null key is never known."""
    return rows.join(known.where(F.col(key).isNotNull()).select(key).distinct(), key, "left_anti").select(rows.columns)
