"""Finds benchmark items that leaked into documents.

An inverted index of the benchmark's items holds each word's BM25 share of an
item's own score, with the largest share in each block of items. Every passage
of every document is a query: block-max WAND gives all items of which the
passage scores at least ``MIN_SCORE``, and an item counts as leaked if enough of
its question's word runs and of its answer's words stand in the passage. Where
nearly all word runs of the question or of the whole item do, it counts as
leaked whatever its score and answer; a second index, of word runs, finds these.

The last sentence of an item is its answer, what precedes it the question; an
item whose question would have under five words is all question. Items of fewer
than five words prove nothing and never match. Null and empty texts match
nothing; repeated rows are judged each on its own; equal items are all
reported.
"""

from __future__ import annotations

import itertools
import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrelay.llm.words import plain_words
from feedrelay.sinks.materialize import settle

MIN_SCORE = 0.5
MIN_OVERLAP = 0.5
#: This share of the word runs of a question or a whole item proves a leak by itself.
SURE_OVERLAP = 0.8
RUN_WORDS = 5
K1, B = 1.2, 0.75
BLOCK_ITEMS = 4
#: Items in one index, which every executor holds; a larger benchmark is searched index by index.
INDEX_ITEMS = 50_000
#: Groups of blocks for which every passage's score is bounded at once.
BOUND_GROUPS = 64
#: Passages of a text that are searched at once.
PASSAGES = 512
#: Words in this share of the items or more are common.
COMMON = 0.03
UNKNOWN = 0
MATCHES = "array<struct<item: int, score: double, question_overlap: double, answer_overlap: double>>"
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(RUN_WORDS)], dtype=np.uint64)


def _runs(terms: np.ndarray) -> np.ndarray:
    """A hash for each run of five terms."""
    count = len(terms) - RUN_WORDS + 1
    return sum(terms[i : i + count].astype(np.uint64) * f for i, f in enumerate(_FACTORS)) if count > 0 else np.zeros(0, np.uint64)


@dataclass
class Postings:
    """A word's items in ascending order, its share of each one's score, and the largest share by block."""

    items: list[int]
    shares: list[float]
    tops: dict[int, float]
    top: float


@dataclass
class Overall:
    """What scores depend on besides the item itself: figures of the whole benchmark, and how many of its items hold each word."""

    items: int
    words_per_item: float
    longest: int
    holding: dict[str, int]


class ItemIndex:
    """BM25 index of benchmark items, by their positions in ``texts``; ``overall`` if they are only a part of the benchmark."""

    def __init__(self, texts: list[str | None], overall: Overall | None = None):
        split = [_question_and_answer(text or "") for text in texts]
        words = [question + answer for question, answer in split]
        judged = [i for i, w in enumerate(words) if len(w) >= RUN_WORDS]
        own = Counter(word for i in judged for word in set(words[i]))
        self.terms = {word: n for n, word in enumerate(sorted(own), UNKNOWN + 1)}
        lengths = [len(words[i]) for i in judged]
        overall = overall or Overall(len(judged), sum(lengths) / max(len(judged), 1), max(lengths, default=RUN_WORDS), own)
        holding, average = overall.holding, overall.words_per_item
        found: dict[int, list[tuple[int, float]]] = defaultdict(list)
        shares: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for i in judged:
            counts = Counter(words[i])
            length = K1 * (1 - B + B * len(words[i]) / average)
            weights = {
                w: math.log(1 + (overall.items - holding[w] + 0.5) / (holding[w] + 0.5)) * n * (K1 + 1) / (n + length)
                for w, n in counts.items()
            }
            whole = sum(weights.values())
            for word, weight in weights.items():
                found[self.terms[word]].append((i, weight / whole))
                shares[i].append((self.terms[word], weight / whole))
        self.postings = {}
        for term, pairs in found.items():
            tops: dict[int, float] = defaultdict(float)
            for i, share in pairs:
                tops[i // BLOCK_ITEMS] = max(tops[i // BLOCK_ITEMS], share)
            self.postings[term] = Postings([i for i, _ in pairs], [s for _, s in pairs], dict(tops), max(tops.values()))
        self.questions = {i: np.unique(_runs(self.numbers(split[i][0]))) for i in judged}
        self.shares = {i: dict(pairs) for i, pairs in shares.items()}
        #: Word runs in ascending order, each with a part that holds it: 2 i is item i's question, 2 i + 1 the whole item.
        parts = {2 * i: self.questions[i] for i in judged} | {2 * i + 1: np.unique(_runs(self.numbers(words[i]))) for i in judged}
        runs = np.concatenate([np.zeros(0, np.uint64), *parts.values()])
        order = np.argsort(runs, kind="stable")
        self.runs, self.holders = runs[order], np.repeat(np.array(list(parts), np.int64), [len(p) for p in parts.values()])[order]
        self.enough = np.full(2 * len(texts), np.inf)
        self.enough[list(parts)] = [SURE_OVERLAP * len(p) - 1e-9 for p in parts.values()]
        self.answers = {i: np.unique(self.numbers(split[i][1])) for i in judged}
        blocks = -(-len(texts) // BLOCK_ITEMS)
        self.groups = min(BOUND_GROUPS, max(blocks, 1))
        self.bounds = np.zeros((len(self.terms) + 1, self.groups), dtype=np.float32)
        for term, p in self.postings.items():
            for block, top in p.tops.items():
                group = block * self.groups // blocks
                self.bounds[term, group] = max(self.bounds[term, group], top)
        self.rare = np.zeros(len(self.terms) + 1, dtype=bool)
        self.rare[[t for t, p in self.postings.items() if len(p.items) < COMMON * len(judged)]] = True
        #: What an item of each group of blocks can get from common words alone.
        self.base = np.zeros(self.groups, dtype=np.float32)
        for i in judged:
            group = i // BLOCK_ITEMS * self.groups // blocks
            own = sum(share for term, share in shares[i] if not self.rare[term])
            self.base[group] = max(self.base[group], own)
        #: A passage is two steps long and starts in each step, so a leaked item lies whole in one of them.
        self.step = overall.longest

    def numbers(self, words: list[str]) -> np.ndarray:
        """The words' numbers in the index, or ``UNKNOWN``."""
        number = self.terms.get
        return np.array([number(word, UNKNOWN) for word in words], dtype=np.int64)

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """Every item of which ``terms`` hold a share of at least ``least``, by block-max WAND."""
        lists = [[p.items[0], 0, p] for p in map(self.postings.get, terms) if p]
        found = []

        def skip_to(entry: list, item: int) -> None:
            _, at, p = entry
            at = bisect_left(p.items, item, at)
            entry[0], entry[1] = (p.items[at] if at < len(p.items) else math.inf), at

        while True:
            lists = [entry for entry in lists if entry[0] != math.inf]
            lists.sort(key=lambda entry: entry[0])
            bound, pivot = 0.0, None
            for n, entry in enumerate(lists):
                bound += entry[2].top
                if bound >= least:
                    pivot = n
                    break
            if pivot is None:
                return found
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            block = item // BLOCK_ITEMS
            if sum(entry[2].tops.get(block, 0.0) for entry in lists[: pivot + 1]) < least:
                after = (block + 1) * BLOCK_ITEMS
                if pivot + 1 < len(lists):
                    after = min(after, lists[pivot + 1][0])
                for entry in lists[: pivot + 1]:
                    skip_to(entry, after)
            elif lists[0][0] == item:
                score = sum(entry[2].shares[entry[1]] for entry in lists[: pivot + 1])
                if score >= least:
                    found.append((item, score))
                for entry in lists[: pivot + 1]:
                    skip_to(entry, item + 1)
            else:
                for entry in lists[:pivot]:
                    skip_to(entry, item)

    def matches(self, terms: np.ndarray, least: float, overlap: float) -> dict[int, tuple[float, float, float]]:
        """The leaked items of a text: their best score, and how much of question and answer stands in one passage."""
        found: dict[int, tuple[float, float, float]] = {}
        for begin in range(0, max(len(terms) - self.step, 1), PASSAGES * self.step):
            part = terms[begin : begin + (PASSAGES + 1) * self.step]
            scored = ((start, self.search(held.tolist(), least - 1e-9), held, False) for start, held in self._promising(part, least))
            for start, items, held, sure in itertools.chain(scored, self._quoted(part)):
                runs = _runs(part[start : start + 2 * self.step]) if items else None
                for item, score in items:
                    question = float(np.isin(self.questions[item], runs).mean())
                    answer = self.answers[item]
                    answered = float(np.isin(answer, held).mean()) if len(answer) else 1.0
                    if (sure or min(question, answered) >= overlap) and (score, question, answered) > found.get(item, (0.0,)):
                        found[item] = (score, question, answered)
        return found

    def _sure(self, runs: np.ndarray) -> list[int]:
        """The items of which ``runs`` hold nearly all of the question or of the whole."""
        runs = np.unique(runs)
        first, last = np.searchsorted(self.runs, runs), np.searchsorted(self.runs, runs, "right")
        held = [self.holders[a:b] for a, b in zip(first[last > first], last[last > first])]
        parts, counts = np.unique(np.concatenate(held), return_counts=True) if held else (np.zeros(0, np.int64), np.zeros(0))
        return np.unique(parts[counts >= self.enough[parts]] // 2).tolist()

    def _quoted(self, terms: np.ndarray) -> Iterator[tuple[int, list[tuple[int, float]], np.ndarray, bool]]:
        """Start of each passage that quotes items, these items with their scores, its distinct known words, and that this is proof."""
        runs = _runs(terms)
        if not len(self.runs) or not len(runs):
            return
        at = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
        steps = np.unique(np.flatnonzero(self.runs[at] == runs) // self.step)
        for n in np.union1d(steps, np.maximum(steps - 1, 0)).tolist():
            passage = terms[n * self.step : (n + 2) * self.step]
            if items := self._sure(_runs(passage)):
                held = np.unique(passage[passage != UNKNOWN])
                yield n * self.step, [(i, sum(self.shares[i].get(t, 0.0) for t in held.tolist())) for i in items], held, True

    def _promising(self, terms: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
        """Start and distinct known words of each passage whose words could reach ``least`` in a group of blocks.

        A first bound takes all common words for present and only adds up the
        rare ones by step; the passages that pass it get the exact bound.
        """
        rare = np.flatnonzero(self.rare[terms])
        sums = np.zeros((max(-(-len(terms) // self.step), 2), self.groups), dtype=np.float32)
        if len(rare):
            step = rare // self.step
            first = np.flatnonzero(np.diff(step, prepend=-1))
            sums[step[first]] = np.add.reduceat(self.bounds[terms[rare]], first, axis=0)
        reach = (sums[:-1] + sums[1:] + self.base).max(axis=1)
        for n in np.flatnonzero(reach >= least - 1e-4).tolist():
            held = np.unique(terms[n * self.step : (n + 2) * self.step])
            if self.bounds[held].sum(axis=0).max() >= least - 1e-4:
                yield n * self.step, held[held != UNKNOWN]


def _question_and_answer(text: str) -> tuple[list[str], list[str]]:
    parts = re.split(r"(?<=[.!?])\s+", text.strip())
    words = [plain_words(part) for part in parts]
    question = [w for part in words[:-1] for w in part]
    return (question, words[-1]) if len(question) >= RUN_WORDS else (question + words[-1], [])


def leaked_items(text: Column, index, least: float = MIN_SCORE, overlap: float = MIN_OVERLAP) -> Column:
    """The items of a broadcast ``ItemIndex`` that leaked into ``text``."""

    @F.arrow_udf(MATCHES)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items: ItemIndex = index.value
        kind = pa.list_(pa.struct([("item", pa.int32()), *((n, pa.float64()) for n in ("score", "question_overlap", "answer_overlap"))]))
        for batch in batches:
            out = []
            for one in batch:
                found = items.matches(items.numbers(plain_words(one.as_py())), least, overlap)
                out.append([
                    {"item": i, "score": s, "question_overlap": q, "answer_overlap": a} for i, (s, q, a) in sorted(found.items())
                ])
            yield pa.array(out, kind)

    return find(text)


def _overall(benchmark: DataFrame) -> Callable[[set[str]], Overall]:
    """Gives the benchmark's figures to each part of it, with the counts of that part's words."""

    @F.arrow_udf("array<string>")
    def item_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([[w for part in _question_and_answer(text or "") for w in part] for text in batch.to_pylist()], pa.list_(pa.string()))

    items = settle(benchmark.select(item_words("text").alias("words")).where(F.size("words") >= RUN_WORDS))
    n_items, average, longest = items.agg(F.count("*"), F.avg(F.size("words")), F.max(F.size("words"))).first()
    counts = settle(items.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("n")))

    def figures(words: set[str]) -> Overall:
        own = counts.join(benchmark.sparkSession.createDataFrame([(w,) for w in words], "word string"), "word")
        return Overall(n_items, average or 0.0, longest or RUN_WORDS, {row["word"]: row["n"] for row in own.collect()})

    return figures


def _indexes(benchmark: DataFrame) -> Iterator[tuple[list, object]]:
    """The item ids and broadcast index of each part of the benchmark; leaks are the same for any number of parts."""
    rows, figures = benchmark.select("item_id", "text").toLocalIterator(), None
    part = list(itertools.islice(rows, INDEX_ITEMS))
    while part:
        after, texts = list(itertools.islice(rows, INDEX_ITEMS)), [row.text for row in part]
        if after and figures is None:
            figures = _overall(benchmark)
        overall = figures and figures({w for text in texts for half in _question_and_answer(text or "") for w in half})
        yield [row.item_id for row in part], benchmark.sparkSession.sparkContext.broadcast(ItemIndex(texts, overall))
        part = after


LEAKS = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item that leaked into it."""
    found = docs.sparkSession.createDataFrame([], LEAKS)
    for ids, index in _indexes(benchmark):
        each = docs.select(F.col("doc_id").cast("bigint"), leaked_items(F.col("text"), index).alias("found")).select("doc_id", F.inline("found"))
        named = F.get(F.lit(ids), F.col("item")).cast("bigint").alias("item_id")
        found = found.unionAll(each.select("doc_id", named, "score", "question_overlap", "answer_overlap"))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents into which any benchmark item leaked."""
    for _, index in _indexes(benchmark):
        docs = docs.where(F.size(leaked_items(F.col("text"), index)) == 0)
    return docs


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of ``folder`` that holds a benchmark item, with the item."""
    return leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
