"""Materialising intermediate tables under the session's shared folder.

Jobs that read one intermediate many times (the decoded story archive, the
looked-up requests, the decisions that three sinks read) write it once and read
it back. That cuts the lineage, so the plans above stay small and a lost
executor recomputes from the written table instead of from the raw logs. The
folder is the cluster's shared ``spark.checkpoint.dir``; where that is unset,
a folder inside the session's warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_made: set[str] = set()


def scratch_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` or the warehouse."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        shared = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(shared or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch")
    return sc.getCheckpointDir()


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def folder_exists(spark: SparkSession, path: str) -> bool:
    files, target = file_system(spark, path)
    return files.exists(target)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that nothing else uses; ``remove_folder`` takes it back."""
    path = f"{scratch_root(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    _made.add(path)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_folder`` of this process named; refuse any other path."""
    if path not in _made:
        raise ValueError(f"not a folder of this run: {path}")
    files, target = file_system(spark, path)
    files.delete(target, True)
    _made.discard(path)


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` now into a reliable checkpoint, which Spark can clean up once unused."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back."""
    path = new_folder(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
