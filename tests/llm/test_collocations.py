"""Phrase counts and scores against plain counting. All texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from feedrelay.llm import collocations
from feedrelay.llm.quotient_filter import Runs, read, shard_starts, tally, write


def expected(rows: list[tuple], least: int, phrases: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        often = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        best = []
        for p, a in often.items():
            inside = {q[i : i + len(p)] for q, c in often.items() if len(q) > len(p) and 100 * c >= 100 * a for i in range(len(q) - len(p) + 1)}
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:phrases], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


@pytest.mark.parametrize("part_words, text_slice", [(1 << 22, 1 << 22), (1, 16)])
def test_phrases_equal_plain_counting(spark, monkeypatch, part_words, text_slice):
    choice = random.Random(4)
    words = "the of New York city hall a to ünder straße is x1 *** 中文".split()
    rows = []
    for i in range(60):
        text = "".join(choice.choice(words + ["new york city hall", "a b a b a b"]) + choice.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x1c "]) for _ in range(60))
        rows.append((choice.choice(["en", "de", "und", None]), text))
    rows += [("en", None), ("fr", ""), ("fr", "only once"), ("en", ". , !"), ("es", "go go go go go go go go"), rows[0]]
    docs = spark.createDataFrame([(i, lang, text, 1, "x") for i, (lang, text) in enumerate(rows)], "doc_id int, lang string, text string, n int, word string")
    if part_words == 1:  # a part for each slice; workers import the module anew, so they get the sizes with the function
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(collocations)
    monkeypatch.setattr(collocations, "PART_WORDS", part_words)
    monkeypatch.setattr(collocations, "SLICE", text_slice)
    try:
        found = collocations.collocations(docs.repartition(3), least=4, phrases=40).collect()
    finally:
        if part_words == 1:
            cloudpickle.unregister_pickle_by_value(collocations)
    assert sorted(tuple(r) for r in found) == expected(rows, 4, 40)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("length, width", [(1, 1), (2, 1), (2, 17), (2, 32), (2, 33), (3, 21), (4, 17), (5, 12), (5, 25), (5, 40), (3, 64)])
def test_filters_keep_runs_and_counts(length, width):
    random_runs = np.random.default_rng(length * width)
    top = min(1 << width, 1 << 62)
    numbers = random_runs.integers(max(top - 40, 0), top, (3000, length))
    runs = Runs(length, width)
    keys, counts = tally(runs.pack(list(numbers.T)))
    counts[::7] += 10**12
    wanted = Counter(map(tuple, numbers.tolist()))
    bits = min(6, runs.bits)
    bounds, back = shard_starts(keys, runs, bits), {}
    for shard, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if b > a:
            own, own_counts = read(write(keys[a:b], counts[a:b], runs, bits), runs, shard, bits)
            assert (own == keys[a:b]).all() and (own_counts == counts[a:b]).all()
            back |= dict(zip(map(tuple, runs.unpack(own).tolist()), (own_counts % 10**12).tolist()))
    assert back == dict(wanted)
