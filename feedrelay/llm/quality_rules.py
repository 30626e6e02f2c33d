"""Quality rules for web documents, tried in the order that rejects most per cost.

Each rule states how one measure of a text condemns it. On a sample, every
rule is timed and its share of rejected documents counted; the rules then run
as a short-circuit chain, cheap and selective ones first, so that most bad
documents never reach the costly repetition count. The order changes the cost
only: a document is kept exactly if no rule rejects it.

Words are runs of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. A null or empty text has no words and is
rejected. Repeated rows are judged each on its own, an empty table gives no
rows, and the input's other columns never take part.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
#: Documents on which the rules' costs and selectivities are estimated.
SAMPLE_DOCUMENTS = 2_000


def _without(text: Column, characters: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)


def blanks_only(text: Column) -> Column:
    """The text with every white space character turned into a blank; null counts as empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), SPACES, F.coalesce(text, F.lit("")))


def word_list(text: Column) -> Column:
    return F.array_remove(F.split(blanks_only(text), " "), "")


def word_chars(text: Column) -> Column:
    """Code points in words."""
    return F.char_length(_without(F.coalesce(text, F.lit("")), " " + SPACES)).cast("bigint")


def symbol_count(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return (F.octet_length(text) - F.octet_length(_without(text, SYMBOLS))).cast("bigint")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.trim(blanks_only(line)) != "")
    return _let(lines, lambda all_lines: F.size(all_lines) - F.size(F.array_distinct(all_lines))).cast("bigint")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of eight words found twice or more in the text.

    Runs are compared by 64-bit hashes. A text without a repeated run, the
    common case, ends at the distinct count; otherwise sorting brings equal
    runs together, and their places give the covered words.
    """

    def next_hashes(hashes: Column, step: int) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - step, F.lit(0))),
            lambda h, i: F.xxhash64(h, F.get(hashes, i + step)),
        )

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda p: _let(
            F.array_sort(F.transform(
                F.filter(p, lambda e, k: (e["h"] == F.get(p, k - 1)["h"]) | (e["h"] == F.get(p, k + 1)["h"])),
                lambda e: e["i"],
            )),
            lambda at: F.aggregate(
                F.transform(at, lambda i, k: F.least(
                    F.lit(WINDOW_WORDS), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW_WORDS)))),
                F.lit(0), lambda total, n: total + n,
            ),
        ))

    one = F.transform(words, lambda w: F.xxhash64(w))
    runs = _let(one, lambda a: _let(next_hashes(a, 1), lambda b: _let(next_hashes(b, 2), lambda c: next_hashes(c, 4))))
    return _let(
        runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered(r))
    ).cast("bigint")


def upper_words(words: Column) -> Column:
    """Words in capitals; those without letters don't count."""
    return F.size(F.filter(words, lambda w: (F.upper(w) == w) & (F.lower(w) != w))).cast("bigint")


#: Each measure as an expression of the text and its list of words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words).cast("bigint"),
    "word_chars": lambda text, words: word_chars(text),
    "n_symbols": lambda text, words: symbol_count(text),
    "n_dup_lines": lambda text, words: duplicate_lines(text),
    "n_repeat_words": lambda text, words: repeated_words(words),
    "n_upper_words": lambda text, words: upper_words(words),
    "n_lines": lambda text, words: F.size(F.split(F.coalesce(text, F.lit("")), "\n")).cast("bigint"),
}


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells from a text's measures, by name, whether the rule condemns it."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


FEW_WORDS = Rule("few words", lambda m: m["n_words"] < 20)
REPEATS = Rule("repeated passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"])
RULES = (
    FEW_WORDS,
    REPEATS,
    Rule("many symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("word length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])),
    Rule("repeated lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("capitals", lambda m: 2 * m["n_upper_words"] > m["n_words"]),
)


class _Measured(dict):
    """Measures of a row: the columns it has already, others as expressions made on demand."""

    def __init__(self, words: Column, present: list[str] | None = None):
        super().__init__({name: F.col(name) for name in present or []})
        self.words = words

    def __missing__(self, name: str) -> Column:
        return MEASURES[name](F.col("text"), self.words)


def rule_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE_DOCUMENTS) -> list[Rule]:
    """``rules`` by estimated rejections per second, best first.

    At most ``sample`` documents are timed, from as few input partitions as hold them.
    """
    texts = docs.select("text").take(sample)
    if not texts:
        return list(rules)
    words = docs.sparkSession.createDataFrame(texts, "text string").withColumn("words", word_list(F.col("text"))).persist()
    measured = _Measured(F.col("words"))

    def timed(condition: Column) -> tuple[float, int]:
        query = words.agg(F.count_if(condition))
        runs = []
        for _ in range(2):
            start = time.perf_counter()
            rejected = query.first()[0]
            runs.append(time.perf_counter() - start)
        return min(runs), rejected

    words.count()
    idle, _ = timed(F.lit(False))
    worth = {}
    for rule in rules:
        seconds, rejected = timed(rule.rejects(measured))
        worth[rule.name] = rejected / max(seconds - idle, 1e-3)
    words.unpersist()
    return sorted(rules, key=lambda rule: -worth[rule.name])


def passes(rules: list[Rule], measured: Mapping[str, Column]) -> Column:
    """True if no rule rejects the row; later rules are computed only for rows that passed the earlier ones."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(measured), F.lit(False)).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns as they are."""
    ordered = rule_order(docs, rules)
    return docs.where(_let(word_list(F.col("text")), lambda words: passes(ordered, _Measured(words))))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document's measures, and whether the rules keep it."""
    reported = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ordered = rule_order(docs, rules)
    words = docs.select("doc_id", "text", word_list(F.col("text")).alias("words"))
    texts, listed = F.col("text"), F.col("words")
    measured = words.select("doc_id", "text", "words", *(MEASURES[m](texts, listed).alias(m) for m in reported))
    base = _Measured(listed, reported)
    return measured.select(
        "doc_id",
        *reported,
        (FEW_WORDS.rejects(base) | REPEATS.rejects(base)).alias("base_failed"),
        passes(ordered, base).alias("kept"),
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document of ``folder``."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))
