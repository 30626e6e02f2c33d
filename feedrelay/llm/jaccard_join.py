"""All documents whose five-word shingles agree by a Jaccard similarity of 0.8 or more.

Equal texts are first gathered into one representative. Each representative
gets a MinHash signature, cut into bands of equal length, the longest that still
finds the wanted share of similar pairs. The documents that agree in a band (a
branch) are then compared exactly, by their whole shingle sets. Large branches are dealt in blocks, so no
task sees more than two blocks, and tasks return counts and group members, never
pairs.

Texts count as equal if they have the same words, whatever their case and
punctuation; texts without words, null included, are equal to each other. A
text of fewer than five words is one shingle. Rows that repeat a document are
copies of it. An empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrelay.llm.components import connected_components
from feedrelay.llm.words import plain_words, run_hashes
from feedrelay.sinks.materialize import materialize, settle

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 10
MAX_DEPTH = 8
RECALL = 0.999
#: A block of a branch: so many texts, and so many words, at most on average.
BLOCK_TEXTS, BLOCK_WORDS = 512, 400_000


def prefix_length(similarity: float, trees: int = TREES, recall: float = RECALL) -> int:
    """Minima in a band, the most of up to ``MAX_DEPTH`` with which ``recall`` of the pairs is expected.

    Two texts agree in a minimum with a chance equal to their similarity, and
    are found if they agree in all minima of any band.
    """
    for depth in range(MAX_DEPTH, 1, -1):
        if 1 - (1 - similarity**depth) ** trees >= recall:
            return depth
    return 1


def minima(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least hash under each of the odd ``factors``."""
    parts = [np.multiply.outer(factors, hashes[i : i + 4096]).min(axis=1) for i in range(0, len(hashes), 4096)]
    return parts[0] if len(parts) == 1 else np.min(parts, axis=0)


def text_key(words: list[str]) -> bytes:
    """128 bits that stand for all texts of these words."""
    return xxhash.xxh3_128_digest(" ".join(words))


SIGNATURES = "row bigint, doc_id bigint, node binary, n_words bigint, branches array<bigint>"


def _sign(batches: Iterator[pa.RecordBatch], trees: int, depth: int) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(1).integers(0, 1 << 63, trees * depth, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        nodes, sizes, branches = [], [], []
        for text in batch.column(2):
            words = plain_words(text.as_py())
            least = minima(run_hashes(words, SHINGLE_WORDS), factors).tobytes()
            nodes.append(text_key(words))
            sizes.append(len(words))
            branches.append([
                xxhash.xxh3_64_intdigest(least[8 * depth * t : 8 * depth * (t + 1)], t) - (1 << 63) for t in range(trees)
            ])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(nodes, pa.binary()), pa.array(sizes, pa.int64()), pa.array(branches, pa.list_(pa.int64()))],
            ["row", "doc_id", "node", "n_words", "branches"],
        )


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = found > 1
    number = np.cumsum(several) - 1
    keep = several[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for start in range(0, int(number[-1]) + 1, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        total += held @ held.T
    np.fill_diagonal(total, [len(s) for s in sets])
    return total.astype(np.int64)


FOUND = "node binary, links bigint, hub binary"


def _compare(rows: list[tuple], similarity: float) -> list[tuple[bytes, int, bytes]]:
    """Links of the texts of one cell: for each linked text the number of new ones, and its group's first text."""
    rows.sort(key=lambda r: r[0])
    nodes, copies, branches, sides, sets = zip(*rows)
    tree, first, second = sides[0][:3]
    sizes = np.array([len(s) for s in sets])
    common = shared_shingles(list(sets))
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-9
    np.fill_diagonal(linked, False)
    if first != second:
        side = np.array([s[3] for s in sides])
        linked &= side[:, None] != side[None, :]
    fresh = linked.copy()
    for earlier in np.array(branches)[:, :tree].T:  # a pair counts in the first tree that finds it
        fresh &= earlier[:, None] != earlier[None, :]
    links = fresh @ np.array(copies)
    group, before = np.arange(len(nodes)), None
    while before is None or (group != before).any():
        before = group
        group = np.minimum(group, np.where(linked, group[None, :], len(nodes)).min(axis=1))
        group = group[group]
    return [(nodes[i], int(links[i]), nodes[group[i]]) for i in np.flatnonzero(linked.any(axis=1))]


def _verify(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each cell; the rows of a cell follow each other."""
    cell, held, out = None, {}, []

    def send() -> pa.RecordBatch:
        columns = list(zip(*out)) or [[], [], []]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.int64(), pa.binary()))], ["node", "links", "hub"]
        )

    for batch in batches:
        for branch, tree, first, second, side, node, copies, branches, text in zip(*(c.to_pylist() for c in batch.columns)):
            if (branch, first, second) != cell:
                if len(held) > 1:
                    out += _compare(list(held.values()), similarity)
                cell, held = (branch, first, second), {}
            shingles = np.unique(run_hashes(plain_words(text), SHINGLE_WORDS))
            held[node] = (node, copies, branches, (tree, first, second, side), shingles)
        if len(out) > 10_000:
            yield send()
            out = []
    if len(held) > 1:
        out += _compare(list(held.values()), similarity)
    yield send()


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` written once, each as ``doc`` with a ``row`` number of its own, as doc_ids may be null or repeated."""
    return materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")


def _classified(rows: DataFrame, similarity: float = SIMILARITY, trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """The class of each of the numbered ``rows``, by a text of the class and by its smallest doc_id, and its links."""
    depth = prefix_length(similarity, trees, recall)
    texts = rows.select("row", F.col("doc.doc_id").cast("bigint").alias("doc_id"), F.col("doc.text").alias("text"))
    signed = settle(texts.mapInArrow(partial(_sign, trees=trees, depth=depth), SIGNATURES))
    distinct = signed.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("row").alias("row"),
        F.count("*").alias("copies"),
        F.any_value("n_words").alias("n_words"),
        F.any_value("branches").alias("branches"),
    )

    members = distinct.select("node", "n_words", F.posexplode("branches").alias("tree", "branch"))
    shared = members.groupBy("branch").agg(F.count("*").alias("texts"), F.sum("n_words").alias("words"))
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("words") / BLOCK_WORDS)).cast("int")
    shared = shared.where("texts > 1").select("branch", F.greatest(blocks, F.lit(1)).alias("blocks"))
    side = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = (
        members.join(shared, "branch")
        .withColumn("side", side)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .groupBy("node")
        .agg(F.collect_list(F.struct(
            "branch", "tree", F.least("side", "other").alias("first"), F.greatest("side", "other").alias("second"), "side"
        )).alias("cells"))
    )
    wanted = distinct.join(cells, "node").select("row", "node", "copies", "branches", "cells")
    compared = (
        texts.select("row", "text").join(wanted, "row")
        .select(F.inline("cells"), "node", "copies", "branches", "text")
        .repartition("branch", "first", "second")
        .sortWithinPartitions("branch", "first", "second")
    )
    found = settle(compared.mapInArrow(partial(_verify, similarity=similarity), FOUND))

    groups = connected_components(found.select("node", "hub"))
    named = groups.join(distinct.select("node", "doc_id"), "node")
    names = named.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    classes = groups.join(names, "component").select("node", "component", "class_id")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    by_text = (
        distinct.select("node", F.col("doc_id").alias("own_id"), "copies").join(classes, "node", "left").join(links, "node", "left")
    )
    return signed.select("row", "doc_id", "node").join(by_text, "node").select(
        "row",
        "doc_id",
        F.coalesce("component", "node").alias("class"),
        F.coalesce("class_id", "own_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )


def similar_documents(
    docs: DataFrame, similarity: float = SIMILARITY, trees: int = TREES, recall: float = RECALL
) -> DataFrame:
    """One row for each document: its class, named by the class's smallest doc_id, and how many others it links to.

    ``n_links`` counts the other rows whose texts are similar enough to this
    one's, equal texts included. Documents joined by a chain of links share a class.
    """
    return _classified(_numbered(docs.select("doc_id", "text")), similarity, trees, recall).select("doc_id", "class_id", "n_links")


def first_of_each_class(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class of similar documents: that of the smallest doc_id; rows without one come last."""
    rows = _numbered(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    kept = _classified(rows).groupBy("class").agg(F.min(order).alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document of ``folder``."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
