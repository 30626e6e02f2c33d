"""Connected components of an undirected graph, by alternating star contractions.

Each round hangs a node's larger neighbours under its smallest one, then its
smaller neighbours too, until every component is a star around its smallest
node. Rounds grow with the logarithm of the graph's diameter. Edges are
shuffled, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrelay.sinks.materialize import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the component's smallest node) for each node in the two columns of ``edges``."""
    one, two = edges.columns
    pairs = edges.select(F.col(one).alias("a"), F.col(two).alias("b")).where("a is not null and b is not null")
    stars = settle(pairs.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    state = None
    while state != (state := tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())):
        both = stars.unionAll(stars.select("low", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("low"))
        large = (
            both.join(least, "node")
            .where("near > node")
            .select(F.col("near").alias("node"), F.least("node", "low").alias("low"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node")
        stars = settle(
            small.select(F.explode(F.array(F.struct("node", F.col("least").alias("low")), F.struct(F.col("low").alias("node"), F.col("least").alias("low")))))
            .select("col.*")
            .where("node != low")
            .distinct()
        )
    alone = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return alone.join(stars, "node", "left").select("node", F.coalesce("low", "node").alias("component"))
