"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

Two documents are linked if the sets of their distinct four-word shingles have a
Jaccard similarity of 0.8 or more. A document's signature is the low 16 bits of
64 minima. Signatures of similar sets differ in few of these codes: in at most
``CHUNKS * (ERRORS + 1) - 1``, for all but about one in 100,000 pairs at 0.8. Cut
into ``CHUNKS`` chunks, two such signatures differ in at most ``ERRORS`` codes of
some chunk. So each chunk is filed once for every choice of codes to leave out, and
all pairs within that distance meet under a common key.

What meets under a key is compared by the whole shingle sets, first with one
member of the group, its hub. Most groups are copies of one text and fall into one
component by that. Where several are left, the members outside the largest
are compared with all others. The work follows the number of members, not of pairs.

Words are runs between white space; only A-Z are lower-cased. A text of one to
three words is one shingle. Texts without words, null included, have an empty set
and are linked with nothing. Texts are read whole, however long. Rows that repeat a
text are linked; rows with the same doc_id count as one document for ``kept``. A
component without any doc_id has a null component_id. An empty table gives no rows;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrelay.llm.components import connected_components
from feedrelay.llm.jaccard_join import minima
from feedrelay.llm.words import lowered_words, run_hashes
from feedrelay.sinks.materialize import materialize, settle

SHINGLE_WORDS = 4
SIMILARITY = 0.8
#: Codes of a signature, its chunks, and the differing codes that a chunk may have.
CODES, CHUNKS, ERRORS = 64, 14, 1
#: Shingles of the members held in memory at once, and members read past them in one task, at most on average.
HELD, PASSED = 500_000, 2048

_FACTORS = np.random.default_rng(13).integers(0, 1 << 63, CODES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes | None) -> np.ndarray:
    """The distinct hashes of the text's four-word runs, ascending."""
    words = lowered_words(text)
    return np.unique(run_hashes(words, SHINGLE_WORDS)) if words else np.empty(0, dtype=np.uint64)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The low 16 bits of the least hash under each of ``CODES`` permutations."""
    return minima(hashes, _FACTORS).astype(np.uint16)


def kept_codes(chunks: int = CHUNKS, errors: int = ERRORS) -> list[list[int]]:
    """For each key of a signature, the codes that it holds: a chunk's without ``errors`` of them."""
    parts = np.array_split(np.arange(CODES), chunks)
    return [sorted(set(part.tolist()) - set(out)) for part in parts for out in combinations(part.tolist(), errors)]


def chunk_keys(codes: np.ndarray) -> np.ndarray:
    """The keys of each signature (a row of ``codes``)."""
    keys = np.empty((len(codes), len(kept_codes())), dtype=np.uint64)
    for number, kept in enumerate(kept_codes()):
        key = np.full(len(codes), number + 1, dtype=np.uint64)
        for column in kept:
            key = (key ^ codes[:, column]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        keys[:, number] = key
    return keys.view(np.int64)


SIGNED = "row bigint, doc_id bigint, shingle_set binary, n_shingles bigint, codes binary"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets, sizes, codes = [], [], []
        for text in batch.column(2):
            found = shingles(text.as_py())
            sizes.append(len(found))
            sets.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            codes.append(signature(found).tobytes() if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sets, pa.binary()), pa.array(sizes, pa.int64()), pa.array(codes, pa.binary())],
            ["row", "doc_id", "shingle_set", "n_shingles", "codes"],
        )


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each key of each signature."""
    for batch in batches:
        if batch.num_rows:
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint16).reshape(-1, CODES)
            keys = chunk_keys(codes)
            nodes = np.repeat(batch.column(0).to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(keys.ravel())], ["node", "key"])


LINKS = "node bigint, other bigint"


def _compare(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links between a cell's held members and those that pass them, as far as they join what no earlier link of the cell did.

    The rows of a cell follow each other, held members first.
    """
    cell, held, groups, whole, owners = None, [], None, None, None
    for batch in batches:
        links = []
        for *place, passes, node, text in zip(*(column.to_pylist() for column in batch.columns)):
            if place != cell:
                cell, held, whole = place, [], None
            found = shingles(text)
            if not passes:
                held.append((node, found))
                continue
            if whole is None:  # all held shingles in order, and whose they are
                sizes, groups = np.array([len(s) for _, s in held]), np.arange(len(held))
                whole = np.concatenate([s for _, s in held])
                order = np.argsort(whole, kind="stable")
                whole, owners = whole[order], np.repeat(groups, sizes)[order]
            first, last = np.searchsorted(whole, found), np.searchsorted(whole, found, side="right")
            hits = last - first
            at = np.arange(hits.sum()) + np.repeat(first - np.cumsum(hits) + hits, hits)
            common = np.bincount(owners[at], minlength=len(held))
            linked = np.flatnonzero(common >= similarity * (sizes + len(found) - common) - 1e-9)
            linked = [i for i in linked if held[i][0] != node]
            for i in linked[:1]:
                links.append((node, held[i][0]))
            for i in linked[1:]:
                if groups[i] != groups[linked[0]]:
                    links.append((held[i][0], held[linked[0]][0]))
                    groups[groups == groups[i]] = groups[linked[0]]
        nodes, others = zip(*links) if links else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(others, pa.int64())], ["node", "other"])


def _linked(cells: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links found in ``cells``: rows of group, first, second (a cell), passes and node."""
    places = cells.groupBy("node").agg(F.collect_list(F.struct("group", "first", "second", "passes")).alias("places"))
    rows = (
        texts.join(places, texts["row"] == places["node"])
        .select(F.inline("places"), "node", "text")
        .repartition("group", "first", "second")
        .sortWithinPartitions("group", "first", "second", "passes")
    )
    return settle(rows.mapInArrow(partial(_compare, similarity=similarity), LINKS))


def _part(size: str, most: int):
    """The part of a group to which a node belongs, and all its parts' numbers, of about ``most`` each."""
    parts = F.ceil(F.col(size) / most).cast("int")
    return F.pmod(F.xxhash64("node"), parts).cast("int"), F.sequence(F.lit(0), parts - 1)


def _hub_cells(members: DataFrame) -> DataFrame:
    """Cells in which every member of a group passes the group's hub."""
    pairs = members.where("node != hub").select("node", "hub").distinct()
    sizes = pairs.groupBy("hub").agg(F.count("*").alias("size"))
    part, parts = _part("size", PASSED)
    passing = pairs.join(sizes, "hub").select(F.col("hub").alias("group"), part.alias("first"), F.lit(0).alias("second"), F.lit(True).alias("passes"), "node")
    hubs = sizes.select(F.col("hub").alias("group"), F.explode(parts).alias("first"), F.lit(0).alias("second"), F.lit(False).alias("passes"), F.col("hub").alias("node"))
    return passing.unionByName(hubs)


def _rest_cells(members: DataFrame, components: DataFrame, sizes: DataFrame) -> DataFrame:
    """Cells in which all members of a group but its hub pass those outside the group's largest component."""
    named = members.where("node != hub").join(components, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    parts = named.join(sizes, "node").groupBy("key", "component").agg(F.sum("n_shingles").alias("size"), F.count("*").alias("texts"))
    groups = parts.groupBy("key").agg(
        F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("size"), F.sum("texts").alias("all"), F.count("*").alias("parts")
    )
    groups = groups.where("parts > 1").select("key", "all", F.col("largest.component").alias("largest"), (F.col("size") - F.col("largest.size")).alias("rest"))
    split = named.join(groups, "key")
    held_part, held_parts = _part("rest", HELD)
    passing_part, passing_parts = _part("all", PASSED)
    passing = split.select("node", F.col("key").alias("group"), F.explode(held_parts).alias("first"), passing_part.alias("second"), F.lit(True).alias("passes"))
    held = split.where("component != largest").select("node", F.col("key").alias("group"), held_part.alias("first"), F.explode(passing_parts).alias("second"), F.lit(False).alias("passes"))
    # A part can stay empty by chance; then nobody is there to compare with.
    filled = held.select("group", "first", "second").distinct()
    return passing.join(filled, ["group", "first", "second"], "left_semi").unionByName(held)


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each document: its set's size, the smallest doc_id it is linked to by any chain, and whether that is its own."""
    numbered = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text")),
        "numbered",
    )
    signed = settle(numbered.mapInArrow(_sign, SIGNED))
    sets = settle(
        signed.where("shingle_set is not null").groupBy("shingle_set").agg(
            F.min("row").alias("node"), F.min("doc_id").alias("doc_id"), F.any_value("codes").alias("codes"), F.any_value("n_shingles").alias("n_shingles")
        )
    )
    filed = sets.select("node", "codes").mapInArrow(_file, "node bigint, key bigint")
    # Similar texts meet under many keys; of groups with the same members one is enough.
    groups = (
        filed.groupBy("key")
        .agg(F.count("*").alias("size"), F.min("node").alias("hub"), F.bit_xor(F.xxhash64("node")).alias("print"))
        .where("size > 1")
        .groupBy("size", "hub", "print")
        .agg(F.min("key").alias("key"))
    )
    members = settle(filed.join(groups.select("key", "hub"), "key"))

    links = _linked(_hub_cells(members), numbered, similarity)
    rest = _linked(_rest_cells(members, connected_components(links), sets.select("node", "n_shingles")), numbered, similarity)
    components = connected_components(links.unionByName(rest))

    placed = sets.select("shingle_set", "node", "doc_id").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(names, "component").select("shingle_set", "component_id")
    component = F.when(F.col("shingle_set").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.join(named, "shingle_set", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document of ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
