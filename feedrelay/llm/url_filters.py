"""Allows or blocks web addresses by rules, and by the words in them where no rule fits.

Host names run words together ("freecasinogames"). A unigram Viterbi search,
with word frequencies from the pages' titles and hyphenated hosts, splits them
again. A multinomial naive Bayes model then weighs the words of host and path.
It learns from the addresses themselves which words go with a short list of
unwanted ones, and blocks an address only if its words speak for that.

A null address, or one without "://", has an empty host and path; no word
speaks against it, so it's allowed. Repeated rows are judged each on its own,
and an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrelay.sinks.materialize import settle

#: Words whose addresses teach the model what to block.
UNWANTED = frozenset(
    "ads adult bet bets betting casino casinos escort gamble gambling loan loans pills poker porn sex slots spam tracker "
    "track viagra xxx".split()
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Longer words are looked up by so many of their first letters.
KEY_LETTERS = 24


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, below a path; ``place`` is both, such as ``example.net/en/``."""

    place: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own_host, slash, own_path = self.place.partition("/")
        return ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)


RULES = (
    Rule("net/", "block"),
    Rule("example.net/en/", "allow"),
    Rule("example.com/de/", "block"),
    Rule("org/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest fitting rule's place and verdict, or null."""
    found = F.lit(None).cast("struct<place: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: len(rule.place)):
        own = F.struct(F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(rule.fits(host, path), own).otherwise(found)
    return found


def names_in(host: Column, path: Column) -> Column:
    """The runs of letters in all host labels but the last, and in the path."""
    labels = F.regexp_extract(host, r"(?s)^(.*)\.", 1)
    return F.regexp_extract_all(F.concat_ws(" ", labels, F.lower(path)), F.lit(r"(\p{L}+)"), 1)


def word_counts(pages: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often it stands in the pages' titles and hyphenated host labels; unwanted words count at least once."""
    title = F.lower(F.regexp_extract("html", r"(?is)<title[^>]*>([^<]*)", 1))
    hyphenated = F.array_join(F.filter(F.split(host_of(F.col("url")), r"\."), lambda label: label.contains("-")), " ")
    found = F.regexp_extract_all(F.concat_ws(" ", title, hyphenated), F.lit(r"(\p{L}+)"), 1)
    words = pages.select(F.explode(found).alias("word"))
    unwanted = pages.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, sorted(UNWANTED)))).alias("word"), F.lit(1).alias("n"))
    return words.groupBy("word").agg(F.count("*").alias("n")).unionAll(unwanted).groupBy("word").agg(F.max("n").alias("n"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each name's number with every part of the name that may be a word, or start a longer one."""
    for batch in batches:
        numbers, parts = [], []
        for number, name in zip(*(column.to_pylist() for column in batch.columns)):
            own = {name[i:end] for i in range(len(name)) for end in range(i + 1, min(i + KEY_LETTERS, len(name)) + 1)}
            numbers += [number] * len(own)
            parts += own
            if len(parts) > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(parts, pa.string())], ["number", "key"])
                numbers, parts = [], []
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(parts, pa.string())], ["number", "key"])


def likeliest_words(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The split of ``name`` with the likeliest words, given how often each known part occurs among ``total`` words."""
    costs, unknown = {word: math.log(total / n) for word, n in counts.items()}, math.log(total) + 1
    long = [word for word in counts if len(word) > KEY_LETTERS and word in name]
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min(
            (best[start][0] + costs.get(name[start:end], unknown + 2.3 * (end - start)), start)
            for start in [*range(max(0, end - KEY_LETTERS), end), *(end - len(word) for word in long if name.endswith(word, 0, end))]
        ))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Each distinct ``name`` with its ``words``; only the counts of a name's own parts travel to it."""
    counts = settle(counts)
    total = counts.agg(F.sum("n")).first()[0] + 1

    @F.arrow_udf("array<string>")
    def split(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch))
            yield pa.array([likeliest_words(name, dict(zip(w or [], n or [])), total) for name, w, n in rows], pa.list_(pa.string()))

    numbered = settle(names.distinct().select(F.monotonically_increasing_id().alias("number"), "name"))
    keyed = counts.withColumn("key", F.substring("word", 1, KEY_LETTERS))
    known = numbered.mapInArrow(_parts, "number bigint, key string").join(keyed, "key")
    known = known.groupBy("number").agg(F.collect_list(F.struct("word", "n")).alias("known"))
    return numbered.join(known, "number", "left").select("name", split("name", "known.word", "known.n").alias("words"))


def word_weights(words: DataFrame) -> tuple[float, DataFrame]:
    """Log odds of blocking an address at all, and how much each ``word`` in ``words`` speaks for it, as ``weight``."""
    unwanted = F.arrays_overlap("words", F.array(*map(F.lit, sorted(UNWANTED))))
    examples = words.select(F.explode("words").alias("word"), F.coalesce(unwanted, F.lit(False)).alias("block"))
    counts = settle(examples.groupBy("word").agg(F.count_if("block").alias("blocked"), F.count_if(~F.col("block")).alias("allowed")))
    distinct, blocked, allowed = (n or 0 for n in counts.agg(F.count("*"), F.sum("blocked"), F.sum("allowed")).first())
    weight = F.log((F.col("blocked") + 1) / (blocked + distinct)) - F.log((F.col("allowed") + 1) / (allowed + distinct))
    return math.log((blocked + 1) / (allowed + 1)), counts.select("word", weight.alias("weight"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    places = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    rows = settle(places.select(
        F.monotonically_increasing_id().alias("row"), "*", fitting_rule(host, path, rules).alias("found"), names_in(host, path).alias("names")
    ))
    named = rows.select("row", F.explode("names").alias("name"))
    split = split_names(named.select("name"), word_counts(pages))
    words = settle(named.join(split, "name").groupBy("row").agg(F.flatten(F.collect_list("words")).alias("words")))
    odds, weights = word_weights(words)
    # Decimals add up to the same sum in any order.
    sums = words.select("row", F.explode("words").alias("word")).join(weights, "word").groupBy("row").agg(
        F.sum(F.col("weight").cast("decimal(18,12)")).alias("weight")
    )
    own = F.when(F.coalesce("weight", F.lit(0)) + odds > 0, "block").otherwise("allow")
    return rows.join(sums, "row", "left").select(
        "page_id", "host", "path", F.col("found.place").alias("rule"), F.coalesce("found.verdict", own).alias("verdict")
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the urls of all pages of ``folder``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
