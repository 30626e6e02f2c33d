"""Near-duplicate components against a comparison of all pairs. All texts are made up for the test."""

import random
import re

import numpy as np
import pytest

from feedrelay.llm import near_duplicates as near

WORDS = [a + b for a in "ka lo mi ne pu ra si to ve wu".split() for b in "ba den fil gor hum jan kel les mor nit".split()]


def edited(text: str, edits: int, seed: int) -> str:
    choice, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[choice.randrange(len(words))] = choice.choice(WORDS) + str(seed)
    return " ".join(words)


def make_texts() -> list[str | None]:
    base = [" ".join(random.Random(i).choices(WORDS, k=40 + 5 * i)) for i in range(30)]
    # Copies with ever more changed words lie on both sides of the threshold, to the text and to each other.
    close = [edited(base[i], 1 + n // 3, 100 * i + n) for i in (5, 12, 20, 29) for n in range(20)]
    chain = [base[25]]
    for n in range(8):
        chain.append(edited(chain[-1], 3, 9000 + n))
    odd = [None, "", " \n\t", "one", "ONE", "two words", "Ünïcode straße 中文", "ünïcode straße 中文", "x" * 70_000, "a b\x0bc\rd\n\n\na b", "\x00 nul", "a\xa0b c d e"]
    return base + close + chain + [base[3].upper(), base[3].replace(" ", " \n "), base[4]] + odd


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def expected(rows: list[tuple]) -> set:
    sets = [shingle_set(text) for _, text in rows]
    component = list(range(len(rows)))

    def root(i):
        return i if component[i] == i else root(component[i])

    for i, one in enumerate(sets):
        for k in range(i):
            both = len(one & sets[k])
            if one and sets[k] and 100 * both >= 80 * (len(one) + len(sets[k]) - both):
                component[root(i)] = root(k)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return {(d, len(sets[i]), least[root(i)], d == least[root(i)]) for i, (d, _) in enumerate(rows)}


def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near, "HELD", 300)  # several parts in a small group
    monkeypatch.setattr(near, "PASSED", 7)
    rows = list(enumerate(make_texts()))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 1, True) for i, t in rows], "doc_id int, text string, node string, key int, kept boolean")
    found = near.near_duplicates(docs.repartition(3)).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected(rows)


def test_signatures_within_the_distance_share_a_key():
    random_codes = np.random.default_rng(3)
    one = random_codes.integers(0, 1 << 16, (200, near.CODES)).astype(np.uint16)
    other = one.copy()
    for row in other:
        places = random_codes.permutation(near.CODES)[: near.CHUNKS * (near.ERRORS + 1) - 1]
        row[places] += np.uint16(1)
    assert (near.chunk_keys(one) == near.chunk_keys(other)).any(axis=1).all()


def test_odd_tables(spark):
    schema = "doc_id bigint, text string"
    assert near.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "same text here now"), (7, "same text here now"), (7, "same text here now"), (None, "alone"), (None, None)]
    found = near.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, [
        (None, 1, 7, False), (7, 1, 7, True), (7, 1, 7, True), (None, 1, None, True), (None, 0, None, True)
    ]))


@pytest.mark.parametrize("text, words", [(None, []), (b" \n", []), ("Äb  C\x0bd\x1ce".encode(), ["Äb".encode().decode("latin-1"), "c", "d\x1ce"])])
def test_words(text, words):
    assert near.lowered_words(text) == words
