"""Token counts of the sections of documents, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the whole document has.
So the document is encoded once, each token's span is found from its bytes, and
spans are matched with the sections they lie in. A token that crosses a border
counts for the section that holds most of its bytes, the earlier one if equal.

Sections are the text's lines, each with its line feed. A null or empty text has
one section without tokens. Long texts are encoded in parts that give the same tokens. Repeated rows are counted each on its own, an empty
table gives no rows, and other columns are ignored.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SECTIONS = "array<struct<start: bigint, length: bigint, tokens: bigint>>"
#: Texts longer than this are encoded in parts, cut where a token ends in any case.
PART_CHARACTERS = 200_000
_TOKEN_END = re.compile(r"(?<=\S)(?= \S)")
#: White space as the split pattern sees it, in runs that are too long for its matcher.
_LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


class SpanEncoder:
    """Tokens of a text as the byte positions at which they end."""

    def __init__(self, ranks: str):
        """``ranks``: lines of a base64 token and its id."""
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("spans", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self._encode, self._merge = encoding.encode_ordinary, encoding._encode_single_piece
        self._lengths = np.zeros(max(tokens.values()) + 1, dtype=np.int64)
        self._lengths[list(tokens.values())] = list(map(len, tokens))

    def ends(self, text: str) -> np.ndarray:
        ids, start = [], 0
        for blank in _LONG_BLANK.finditer(text):
            # One piece for the pattern, but for the last blank if a word follows, which that may join.
            end = blank.end() - (blank.end() < len(text))
            ids += self._ids(text[start : blank.start()]) + self._merge(text[blank.start() : end])
            start = end
        return np.cumsum(self._lengths[ids + self._ids(text[start:])])

    def _ids(self, text: str) -> list[int]:
        ids, start = [], 0
        while len(text) - start > PART_CHARACTERS and (cut := _TOKEN_END.search(text, start + PART_CHARACTERS)):
            ids += self._encode(text[start : cut.start()])
            start = cut.start()
        return ids + self._encode(text[start:] if start else text)


def tokens_by_section(ends: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """How many tokens count for each section; ``borders`` are the sections' starts and the text's end."""
    starts = np.concatenate([[0], ends[:-1]])
    first = np.searchsorted(borders, starts, side="right") - 1
    last = np.searchsorted(borders, ends - 1, side="right") - 1
    for token in np.flatnonzero(first != last):
        sections = np.arange(first[token], last[token] + 1)
        held = np.minimum(borders[sections + 1], ends[token]) - np.maximum(borders[sections], starts[token])
        first[token] = sections[held.argmax()]
    return np.bincount(first, minlength=len(borders) - 1)


def section_tokens(text: Column, ranks) -> Column:
    """Start, length (in UTF-8 bytes) and tokens of each line of ``text``, by broadcast ``ranks``."""

    @F.arrow_udf(SECTIONS)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = SpanEncoder(ranks.value)
        for batch in batches:
            starts, lengths, tokens = [], [], []
            for one in batch:
                text = one.as_py() or ""
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                inner = np.flatnonzero(data[:-1] == 10) + 1
                borders = np.concatenate([[0], inner, [len(data)]])
                starts.append(borders[:-1])
                lengths.append(np.diff(borders))
                tokens.append(tokens_by_section(encoder.ends(text), borders) if text else np.zeros(1, np.int64))
            offsets = np.concatenate([[0], np.cumsum(list(map(len, starts)))]).astype(np.int32)
            columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *c])) for c in (starts, lengths, tokens)]
            yield pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["start", "length", "tokens"]))

    return count(text)


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """A row for each section of each document: its place, span and tokens.

    ``ranks_path`` is a tokenizer's rank file on the driver, which is sent to
    the executors (its size doesn't depend on the data).
    """
    with open(ranks_path, encoding="ascii") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    counted = docs.select("doc_id", section_tokens(F.col("text"), ranks).alias("sections"))
    return counted.select("doc_id", F.posexplode("sections").alias("section", "span")).select("doc_id", "section", "span.*")


def counted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document of ``folder``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
