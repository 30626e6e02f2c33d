"""Hard negatives for contrastive training: near vectors with another label.

An anchor's positives are the rows of its label with the greatest scores. For each
positive, the negatives are the best rows of other labels within a window of scores
just below the positive's. A score is the inner product with the anchor, of components
rounded down to 1/256.

Rows are dealt into blocks, each of which becomes a cover tree (``feedrelay.llm.cover_tree``)
in one task. All anchors pass all blocks, twice: for the positives, and then for the
negatives in the positives' windows. A search takes a tree's leaves by their best possible score and
ends when no other leaf can do better. All scores are exact.

Rows without a vec_id, a label or a vector, or with a null or non-finite component,
take no part. Of rows with the same vec_id the one with the smallest label, then vector, does.
Missing components of shorter vectors count as 0. Ties go to the smaller vec_id. Scores
must fit in 64 bits. Empty tables give no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrelay.llm.cover_tree import CoverTree
from feedrelay.sinks.materialize import settle

POSITIVES, NEGATIVES = 5, 5
#: A negative's score, in percent of the positive's.
LOWEST, HIGHEST = 80, 100
#: Rows of a block, at least where there are tasks for fewer and at most; anchors searched for at once.
SMALL_BLOCK, LARGE_BLOCK, TOGETHER = 1024, 1 << 17, 128


def scaled(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the whole-number vector of each row that takes part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("bigint"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    one = F.min(F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector")))
    return rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(one.alias("row")).select("vec_id", "row.*")


def _matrix(rows: list[list[int]], width: int) -> np.ndarray:
    if all(len(row) == width for row in rows):
        return np.array(rows, dtype=np.int64).reshape(len(rows), width)
    return np.array([row[:width] + [0] * (width - len(row)) for row in rows], dtype=np.int64).reshape(len(rows), width)


def _best(tree: CoverTree, ids: np.ndarray, fits: np.ndarray, query: np.ndarray, leaves: tuple, windows: list[tuple], wanted: int) -> list[list[tuple]]:
    """For each window the ``wanted`` best (score, id) of the rows that fit, from leaves in order of their bounds."""
    starts, ends, bounds = leaves
    order = np.argsort(-bounds, kind="stable")
    order = order[bounds[order] > -np.inf]
    best: list[list[tuple]] = [[] for _ in windows]
    at, step = 0, 2
    while at < len(order):
        if all(bounds[order[at]] < (found[-1][0] if len(found) == wanted else low) for found, (low, _) in zip(best, windows)):
            break
        rows = np.concatenate([tree.order[starts[i] : ends[i]] for i in order[at : at + step]])
        at, step = at + step, step * 2
        rows = rows[fits[rows]]
        scores = tree.products(rows, query)
        for number, (low, high) in enumerate(windows):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            if len(inside) > wanted:  # all that reach the last place, ties too
                least = np.partition(scores[inside], len(inside) - wanted)[len(inside) - wanted]
                inside = inside[scores[inside] >= least]
            found = best[number] + list(zip(scores[inside].tolist(), ids[rows[inside]].tolist()))
            best[number] = sorted(found, key=lambda x: (-x[0], x[1]))[:wanted]
    return best


FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"
_EVERY = (np.iinfo(np.int64).min, np.iinfo(np.int64).max)


def _search(batches: Iterator[pa.RecordBatch], wanted: int) -> Iterator[pa.RecordBatch]:
    """The best rows of a block for each anchor that passes it; an anchor with positives wants other labels, in their windows."""
    block, held, tree, ids, labels = None, [], None, None, None
    for batch in batches:
        rows, at, out = list(zip(*(column.to_pylist() for column in batch.columns))), 0, []
        while at < len(rows):
            if rows[at][0] != block:
                block, held, tree = rows[at][0], [], None
            if not rows[at][1]:
                held.append(rows[at][2:5])
                at += 1
                continue
            if tree is None:
                width = max([len(row[2]) for row in held], default=0)
                ids, labels = (np.array([row[i] for row in held], dtype=np.int64) for i in (0, 1))
                tree = CoverTree(_matrix([row[2] for row in held], width)) if width else False
            end = at
            while end < len(rows) and end - at < TOGETHER and rows[end][0] == block:
                end += 1
            anchors, at = rows[at:end], end
            if not tree:
                continue
            queries = _matrix([row[4] for row in anchors], tree.points.shape[1])
            windows = [[(-(-LOWEST * p["score"] // 100), HIGHEST * p["score"] // 100) for p in row[5]] if row[5] else [_EVERY] for row in anchors]
            most = max(map(len, windows))
            edges = np.array([w + w[-1:] * (most - len(w)) for w in windows], dtype=np.float64)
            starts, ends, bounds = tree.leaves(queries, edges[:, :, 0], edges[:, :, 1])
            for query, row, own, bound in zip(queries, anchors, windows, bounds):
                fits = (labels != row[3] if row[5] else labels == row[3]) & (ids != row[2])
                for place, found in enumerate(_best(tree, ids, fits, query, (starts, ends, bound), own, wanted)):
                    positive = row[5][place] if row[5] else {"vec_id": None, "score": None}
                    out += [(row[2], positive["vec_id"], positive["score"], i, score) for score, i in found]
        columns = list(zip(*out)) or [[]] * 5
        names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _pass(rows: DataFrame, anchors: DataFrame, blocks: int, wanted: int, keys: list[str]) -> DataFrame:
    """The ``wanted`` best rows of all blocks for each of ``keys``, with their rank."""
    held = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("passes"), "vec_id", "label", "vector")
    passing = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("passes"), "vec_id", "label", "vector", "positives")
    together = held.unionByName(passing, allowMissingColumns=True).repartition(blocks, "block").sortWithinPartitions("block", "passes")
    found = together.mapInArrow(partial(_search, wanted=wanted), FOUND)
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """The negatives of each anchor and positive, best first, with both scores.

    ``vectors`` has vec_id, label and embedding; ``anchors`` has the vec_ids to start
    from. An anchor without another row of its label, or without rows in a window, gives none.
    """
    rows = settle(scaled(vectors))
    n_rows, tasks = rows.count(), vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-n_rows // LARGE_BLOCK), min(-(-n_rows // SMALL_BLOCK), 2 * tasks), 1)
    chosen = rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    no_positives = F.lit(None).cast("array<struct<vec_id: bigint, score: bigint>>")
    near = _pass(rows, chosen.withColumn("positives", no_positives), blocks, positives, ["anchor_id"])
    listed = near.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    with_positives = settle(chosen.join(listed.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))
    found = _pass(rows, with_positives, blocks, negatives, ["anchor_id", "positive_id"])
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
