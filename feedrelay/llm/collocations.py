"""Phrases whose words stand together more often than chance, by language.

Texts are encoded once, in parts of bounded size, with a dictionary of their own
each. Words that occur often enough get a number for the whole corpus, which goes
back to the parts' dictionaries. Runs of two words are then counted in counting
quotient filters (``feedrelay.llm.quotient_filter``): each part makes one, cut into shards by its
keys, and the parts' filters of a shard are merged. A phrase can't be frequent
unless all runs in it are, so each part learns which of its pairs are frequent and
counts runs of three to five words only where all pairs are. All counts are exact.

Only A-Z are lower-cased. Texts are split into pieces at ``.,;:!?`` and line
breaks, and phrases don't cross pieces. Null and empty texts hold no words; long
texts are read in slices. A null language is ``und``. Repeated rows count each time.
An empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrelay.llm.quotient_filter import Runs, read, shard_starts, tally, write
from feedrelay.sinks.materialize import materialize, settle

LONGEST = 5
LEAST_COUNT = 100
PHRASES = 2000
#: Words encoded as one part, and bytes of a text split at once.
PART_WORDS, SLICE = 1 << 19, 1 << 20
#: Words of the corpus for each shard of the filters.
SHARD_WORDS = 1 << 22

_BREAK = 255  # stands in no UTF-8 text
_PLAIN = bytes(_BREAK if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
_MARK = bytes([_BREAK])


class _Numbers(dict):
    """The numbers of one language's words in a part, given when a word is first asked for."""

    def __init__(self, language: str, entries: list[tuple[str, bytes]]):
        super().__init__({_MARK: -1})
        self.language, self.entries = language, entries

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.entries)
        self.entries.append((self.language, word))
        return number


def _slices(text: bytes) -> Iterator[bytes]:
    """``text`` with breaks marked, in slices that end at a break."""
    plain, start = text.translate(_PLAIN), 0
    while len(plain) - start > SLICE:
        end = plain.rfind(_MARK, start, start + SLICE) + 1 or plain.find(_MARK, start) + 1 or len(plain)
        yield plain[start:end]
        start = end
    yield plain[start:]


_ENTRY = pa.struct([("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())])
PARTS = "part bigint, entries array<struct<lang string, word binary, n bigint>>, words binary"


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the texts: their dictionary with counts, and the texts as its numbers, -1 at breaks."""
    part = TaskContext.get().partitionId() << 32
    entries, numbers, streams, held = [], {}, [], 0

    def send() -> pa.RecordBatch:
        words = np.concatenate(streams)
        counts = np.bincount(words[words >= 0], minlength=len(entries))
        listed = pa.StructArray.from_arrays(
            [pa.array([e[0] for e in entries], pa.string()), pa.array([e[1] for e in entries], pa.binary()), pa.array(counts, pa.int64())],
            fields=list(_ENTRY),
        )
        one = pa.ListArray.from_arrays(pa.array([0, len(entries)], pa.int32()), listed)
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), one, pa.array([words.tobytes()], pa.binary())], ["part", "entries", "words"])

    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for piece in _slices(text.as_py() or b""):
                words = piece.replace(_MARK, b" \xff ").split()
                if not words:
                    continue
                known = numbers.get(language)
                if known is None:
                    known = numbers[language] = _Numbers(language, entries)
                streams += [np.fromiter(map(known.__getitem__, words), dtype=np.int32, count=len(words)), np.array([-1], dtype=np.int32)]
                held += len(words)
                if held >= PART_WORDS:
                    yield send()
                    part += 1
                    entries, numbers, streams, held = [], {}, [], 0
    if held:
        yield send()


def _number_type(width: int) -> type:
    """Holds numbers of ``width`` bits, and -1."""
    return np.int32 if width < 32 else np.int64


def _renumber(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The parts' words by their numbers in the corpus, -1 for rare words; what can't be in a run is left out."""
    for batch in batches:
        for part, words, known in zip(batch.column(0), batch.column(1), batch.column(2)):
            words, known = np.frombuffer(words.as_buffer(), dtype=np.int32), known.values
            numbers = np.full(max(int(words.max()), int(known.field(0).to_numpy().max())) + 2, -1, dtype=_number_type(width))
            numbers[known.field(0).to_numpy()] = known.field(1).to_numpy()
            ids = np.concatenate([numbers[-1:], numbers[words], numbers[-1:]])
            frequent = ids >= 0
            in_run = frequent[1:-1] & (frequent[:-2] | frequent[2:])
            ids = ids[1:-1][in_run | np.concatenate([[False], in_run[:-1]])]
            yield pa.RecordBatch.from_arrays([pa.array([part.as_py()], pa.int64()), pa.array([ids.tobytes()], pa.binary())], ["part", "ids"])


FILTERS = "length int, shard int, part bigint, filter binary"


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.binary())
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["length", "shard", "part", "filter"])


def _runs_at(ids: np.ndarray, starts: np.ndarray, runs: Runs) -> np.ndarray:
    return runs.pack([ids[starts + place] for place in range(runs.length)])


def _filters(part: int, keys: np.ndarray, runs: Runs, shard_bits: int) -> list[tuple]:
    keys, counts = tally(keys)
    bits = min(shard_bits, runs.bits)
    bounds = shard_starts(keys, runs, bits)
    return [
        (runs.length, shard, part, write(keys[a:b], counts[a:b], runs, bits))
        for shard in np.flatnonzero(np.diff(bounds)).tolist() for a, b in [bounds[shard : shard + 2]]
    ]


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``keys`` are among ``known``, which are in order and not empty."""
    if keys.shape[1] == 1:
        return known[np.minimum(np.searchsorted(known[:, 0], keys[:, 0]), len(known) - 1), 0] == keys[:, 0]
    _, names = np.unique(np.concatenate([known, keys]), axis=0, return_inverse=True)
    return np.isin(names.ravel()[len(known) :], names.ravel()[: len(known)])


def _count_pairs(batches: Iterator[pa.RecordBatch], width: int, shard_bits: int) -> Iterator[pa.RecordBatch]:
    """Each part's filters of runs of two words."""
    runs = Runs(2, width)
    for batch in batches:
        for part, ids in zip(batch.column(0), batch.column(1)):
            ids = np.frombuffer(ids.as_buffer(), dtype=_number_type(width))
            starts = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
            yield _rows(_filters(part.as_py(), _runs_at(ids, starts, runs), runs, shard_bits))


def _count_longer(batches: Iterator[pa.RecordBatch], width: int, shard_bits: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Each part's filters of longer runs in which all pairs are frequent; a part comes with its filters of these."""
    pairs = Runs(2, width)
    bits = min(shard_bits, pairs.bits)
    for batch in batches:
        for part, ids, frequent in zip(batch.column(0), batch.column(1), batch.column(2)):
            ids = np.frombuffer(ids.as_buffer(), dtype=_number_type(width))
            known, _ = tally(np.concatenate([read(f["filter"], pairs, f["shard"], bits)[0] for f in frequent.as_py()]))
            starts = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
            linked = np.zeros(len(ids) + longest, dtype=bool)
            linked[starts[_among(_runs_at(ids, starts, pairs), known)]] = True
            whole, rows = linked.copy(), []
            for length in range(3, longest + 1):
                whole[: -length + 2] &= linked[length - 2 :]
                runs = Runs(length, width)
                rows += _filters(part.as_py(), _runs_at(ids, np.flatnonzero(whole[: len(ids)]), runs), runs, shard_bits)
            yield _rows(rows)


def _merge(batches: Iterator[pa.RecordBatch], width: int, shard_bits: int, least: int, tell_parts: bool) -> Iterator[pa.RecordBatch]:
    """The frequent runs of each shard, as a filter without a part; with ``tell_parts`` also those of each part."""

    def merged(length: int, shard: int, pieces: list[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
        runs = Runs(length, width)
        bits = min(shard_bits, runs.bits)
        filters = [read(piece, runs, shard, bits) for _, piece in pieces]
        keys, counts = tally(np.concatenate([k for k, _ in filters]), np.concatenate([c for _, c in filters]))
        often = counts >= least
        keys, counts = keys[often], counts[often]
        if len(keys):
            yield _rows([(length, shard, None, write(keys, counts, runs, bits))])
        if tell_parts and len(keys):
            for (part, _), (own, own_counts) in zip(pieces, filters):
                kept = _among(own, keys)
                if kept.any():
                    yield _rows([(length, shard, part, write(own[kept], own_counts[kept], runs, bits))])

    place, pieces = None, []
    for batch in batches:
        for length, shard, part, piece in zip(*(column.to_pylist() for column in batch.columns)):
            if (length, shard) != place:
                if pieces:
                    yield from merged(*place, pieces)
                place, pieces = (length, shard), []
            pieces.append((part, piece))
    if pieces:
        yield from merged(*place, pieces)


def _unpack(batches: Iterator[pa.RecordBatch], width: int, shard_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for length, shard, piece in zip(*(column.to_pylist() for column in batch.columns)):
            runs = Runs(length, width)
            keys, counts = read(piece, runs, shard, min(shard_bits, runs.bits))
            ids = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * length, pa.int32()), pa.array(runs.unpack(keys).ravel()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(counts)], ["ids", "f"])


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a gapless number ``name`` from 0, in any order."""
    placed = settle(rows.select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_place")))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)  # a row for each task
    first = placed.groupBy("_task").agg(F.count("*").alias("_rows"), F.min("_place").alias("_least"))
    first = first.select("_task", "_least", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return placed.join(first, "_task").withColumn(name, F.col("_place") - F.col("_least") + F.col("_start")).drop("_task", "_place", "_least", "_start")


def _product(*factors: str) -> Column:
    """A product with up to 38 digits."""
    whole = F.lit(1).cast("decimal(38,0)")
    for factor in factors:
        whole = (whole * F.expr(factor).cast("decimal(20,0)")).cast("decimal(38,0)")
    return whole


def frequent_runs(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All runs of up to ``longest`` words that occur ``least`` times in a language.

    Returns the words (lang, word, word_id), the runs (ids, f) and each language's number of words (lang, n).
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    parts = materialize(texts.mapInArrow(_encode, PARTS), "encoded_texts")
    entries = parts.select("part", F.posexplode("entries").alias("number", "entry")).select("part", "number", "entry.*")
    counted = entries.groupBy("lang", "word").agg(F.sum("n").alias("f"))
    totals = settle(entries.groupBy("lang").agg(F.sum("n").alias("n")))
    words = settle(_numbered(counted.where(F.col("f") >= least), "word_id"))
    n_words, corpus = words.count(), totals.agg(F.sum("n")).first()[0] or 0
    width = max(n_words.bit_length(), 1)
    shard_bits = max((corpus // SHARD_WORDS).bit_length(), 6)

    known = entries.join(words, ["lang", "word"]).groupBy("part").agg(F.collect_list(F.struct(F.col("number").cast("int").alias("number"), "word_id")).alias("known"))
    coded = materialize(parts.select("part", "words").join(known, "part").mapInArrow(partial(_renumber, width=width), "part bigint, ids binary"), "numbered_texts")

    def merge(filters: DataFrame, tell_parts: bool) -> DataFrame:
        together = filters.repartition("length", "shard").sortWithinPartitions("length", "shard")
        return settle(together.mapInArrow(partial(_merge, width=width, shard_bits=shard_bits, least=least, tell_parts=tell_parts), FILTERS))

    pairs = merge(coded.mapInArrow(partial(_count_pairs, width=width, shard_bits=shard_bits), FILTERS), True)
    told = pairs.where("part is not null").groupBy("part").agg(F.collect_list(F.struct("shard", "filter")).alias("frequent"))
    longer = merge(coded.join(told, "part").mapInArrow(partial(_count_longer, width=width, shard_bits=shard_bits, longest=longest), FILTERS), False)
    filters = pairs.where("part is null").unionByName(longer).select("length", "shard", "filter")
    runs = filters.mapInArrow(partial(_unpack, width=width, shard_bits=shard_bits), "ids array<bigint>, f bigint")
    return words, settle(runs.unionByName(words.select(F.array("word_id").alias("ids"), "f"))), totals


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, phrases: int = PHRASES) -> DataFrame:
    """Each language's best phrases: lang, rank, phrase, a, l, r, n and score.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the two parts
    do into which its weakest cut divides it, ``n`` the language's number of words, and
    the score a thousand times ``a * n / (l * r)``. Phrases that occur only within a longer one are left out.
    """
    words, runs, totals = frequent_runs(docs, longest, least)
    several = runs.where("size(ids) > 1")
    shorter = several.where("size(ids) > 2").select(F.explode(F.expr("array(slice(ids, 1, size(ids) - 1), slice(ids, 2, size(ids) - 1))")).alias("ids"), "f")
    covered = shorter.groupBy("ids").agg(F.max("f").alias("longer"))
    own = several.join(covered, "ids", "left").where("longer is null or longer < f").select("ids", F.col("f").alias("a"))

    spelled = (
        own.select("ids", "a", F.posexplode("ids").alias("place", "word_id"))
        .join(words.select("word_id", "lang", F.col("word").cast("string").alias("word")), "word_id")
        .groupBy("ids", "a")
        .agg(F.any_value("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
        .select("ids", "a", "lang", F.array_join("words.word", " ").alias("phrase"))
    )
    cuts = spelled.join(totals, "lang").select("*", F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("slice(ids, 1, k)"), "right": F.expr("slice(ids, k + 1, size(ids) - k)")})
    cuts = cuts.join(runs.toDF("left", "l"), "left").join(runs.toDF("right", "r"), "right")
    score = F.call_function("div", _product("1000", "a", "n"), _product("l", "r"))
    weakest = cuts.groupBy("ids").agg(F.min(F.struct(score.alias("score"), "k", "lang", "phrase", "a", "l", "r", "n")).alias("cut")).select("cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= phrases)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of the documents of ``folder``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
