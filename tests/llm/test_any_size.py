"""Results that must not depend on how large the input is. All texts are made up for the test."""

import os
import random

import numpy as np
import pytest

from feedrelay.llm import decontamination, token_counts, url_filters

WORDS = [a + b for a in "ka lo mi ne pu ra si to ve wu".split() for b in "ba den fil gor hum jan kel les mor nit".split()]


def test_leaks_are_the_same_for_one_index_and_for_several(spark, monkeypatch):
    choice = random.Random(3)
    items = [" ".join(choice.choices(WORDS[: 20 + i], k=8 + i)) + ". " + " ".join(choice.choices(WORDS, k=3)) + "." for i in range(60)] + [None, "two words"]
    texts = []
    for i in range(150):
        words = " ".join(choice.choices(WORDS, k=60)).split()
        share = choice.choice([0.8, 0.95, 1.0])
        quoted = [w for w in choice.choice(items[:60]).split() if choice.random() < share]
        texts.append(" ".join(words[:30] + quoted + words[30:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")

    def found():
        return sorted((r["doc_id"], r["item_id"], *(round(x, 9) for x in r[2:])) for r in decontamination.leaks(docs, benchmark).collect())

    whole = found()
    assert len(whole) > 50
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 13)
    assert found() == whole


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return token_counts.SpanEncoder(file.read())


def test_tokens_of_very_long_blank_runs(encoder):
    ends = encoder.ends("a" + " " * 2_000_000 + "word\n")
    assert ends[-1] == 2_000_006 and (np.diff(ends) > 0).all()


@pytest.mark.parametrize("text", ["a{}b c", "{}", "a{}", "{}.", "a {}  x{}y"])
@pytest.mark.parametrize("blank", [" ", "\n", " \n", "\t ", "　", "\r\n"])
def test_long_blank_runs_give_the_tokens_of_the_whole_text(encoder, monkeypatch, text, blank):
    text = text.replace("{}", blank * 40)
    whole = encoder.ends(text)
    monkeypatch.setattr(token_counts, "_LONG_BLANK", token_counts.re.compile(token_counts._LONG_BLANK.pattern.replace("50000", "30")))
    assert encoder.ends(text).tolist() == whole.tolist()


def test_long_words_in_host_names(spark):
    long = "donaudampfschifffahrtsgesellschaft"
    assert url_filters.likeliest_words("free" + long + "games", {"free": 5, long: 2, "games": 5, long[:24] + "x": 9}, 100) == ["free", long, "games"]
    pages = spark.createDataFrame([(i, f"http://a{i}.example.com/", f"<title>free {long} games</title>") for i in range(5)], "page_id int, url string, html string")
    names = spark.createDataFrame([("free" + long + "games",)], "name string")
    assert url_filters.split_names(names, url_filters.word_counts(pages)).first()["words"] == ["free", long, "games"]
