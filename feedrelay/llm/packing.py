"""Cost-balanced packing of documents into fixed-length training sequences.

A sequence costs time in proportion to its tokens plus, for attention, to the
square of each document piece in it. Pieces are dealt in descending order, each
to the cheapest sequence that still has room for it, so that sequences are full
and take about equally long. Every task packs the documents it reads, window by
window: token ids never cross the network, and each window leaves less than one
sequence of padding.

Every document ends with an end-of-document id. Null and empty texts are that
id alone; repeated rows are packed each on its own; columns besides the id and
the text are ignored; an empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrelay.llm.word_bpe import WordEncoder

CAPACITY = 2048
END_OF_DOCUMENT = 1
WINDOW_TOKENS = 2_000_000
#: Relative cost of attention: a token costs 1 plus this for each token of its piece.
ATTENTION_COST = 1 / 4096
PIECES = (
    "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


def assign(lengths: list[int], capacity: int, attention_cost: float) -> list[tuple[int, int, int, int, int]]:
    """Deal documents of ``lengths`` tokens into as few sequences as their sum needs.

    Returns (document, start, length, sequence, offset) for each piece. A
    document is cut only where it exceeds a sequence, or where no sequence has
    room for all of it.
    """
    room = np.full(-(-sum(lengths) // capacity), capacity, dtype=np.int64)
    cost = np.zeros(len(room))
    pieces = []
    full = 0  # sequences taken whole by long documents
    rest = []
    for doc, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append((doc, start, capacity, full, 0))
            full += 1
        if length % capacity:
            rest.append((length % capacity, doc, length - length % capacity))
    room[:full] = 0
    for length, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while length:
            fits = np.where(room >= length, cost, np.inf)
            to = int(fits.argmin())
            if fits[to] == np.inf:
                to = int(room.argmax())
            part = min(length, int(room[to]))
            pieces.append((doc, start, part, to, capacity - int(room[to])))
            room[to] -= part
            cost[to] += part * (1 + attention_cost * part)
            start, length = start + part, length - part
    return pieces


def _pack_batches(
    batches: Iterator[pa.RecordBatch], vocabulary, capacity: int, attention_cost: float, window_tokens: int
) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(vocabulary)
    end = END_OF_DOCUMENT.to_bytes(4, "little")
    context = TaskContext.get()
    sequence = (context.partitionId() if context else 0) << 33
    window: list[tuple[int | None, bytes]] = []
    held = 0

    def packed() -> pa.RecordBatch:
        nonlocal sequence
        pieces = assign([len(ids) // 4 for _, ids in window], capacity, attention_cost)
        columns = list(zip(*(
            (window[d][0], start, n, window[d][1][4 * start : 4 * (start + n)], len(window[d][1]) // 4, sequence + to, at)
            for d, start, n, to, at in pieces
        )))
        sequence += 1 + max(columns[5]) - sequence
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoder.encode(text.as_py()) + end
            window.append((doc_id, ids))
            held += len(ids) // 4
            if held >= window_tokens:
                yield packed()
                window, held = [], 0
    if window:
        yield packed()


_encoders: dict[int, WordEncoder] = {}


def _encoder(vocabulary) -> WordEncoder:
    """One encoder for each vocabulary and Python worker, so tasks share its chunks."""
    key = vocabulary.id if hasattr(vocabulary, "id") else id(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(vocabulary.value)
    return _encoders[key]


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = CAPACITY,
    attention_cost: float = ATTENTION_COST,
    window_tokens: int = WINDOW_TOKENS,
) -> DataFrame:
    """Pack all of ``docs`` (doc_id, text); one row for each piece, with its token ids.

    ``vocabulary_path`` is a tokenizer's JSON file on the driver, which is sent
    to the executors (its size doesn't depend on the data). ``token_ids`` holds
    little-endian unsigned 32-bit ids; ``offset`` is the piece's place in its
    sequence.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    pack = partial(
        _pack_batches,
        vocabulary=vocabulary,
        capacity=capacity,
        attention_cost=attention_cost,
        window_tokens=window_tokens,
    )
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, PIECES)


def default_vocabulary() -> str:
    """The word BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in the packed sequences, with a checksum of each piece."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), default_vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
