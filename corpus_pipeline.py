"""Prepares a document corpus for language-model training, stage by stage.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is
written before the next stage reads it. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedrelay.llm import decontamination, jaccard_join, packing, quality_classifier, quality_rules
from feedrelay.sinks.materialize import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the classifier rejects; it learns from the labels of all documents."""
    labelled = spark.read.parquet(f"{folder}/documents.parquet")
    return quality_classifier.accepted(docs, labelled, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return jaccard_join.first_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents' token ids, packed into training sequences."""
    return packing.pack_documents(docs, packing.default_vocabulary())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("similar documents", drop_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written to the session's shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
