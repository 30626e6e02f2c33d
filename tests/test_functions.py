"""Column rules: item links, title budget, relative age, post ids."""

import hashlib

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from feedrelay.functions.ids import origin_of, post_id
from feedrelay.functions.links import effective_url, item_link, item_ref
from feedrelay.functions.titles import fit_title

H = "news.feedsite.example/item?id="


@pytest.mark.parametrize(
    "text, expected",
    [
        ("https://" + H + "42", 42),
        ("see " + H + "007x", 7),
        (H + "1 " + H + "2", 1),
        ("fake" + H + "5", 5),
        (H + "9223372036854775807", 9223372036854775807),
        (H + "9" * 20 + " " + H + "3", None),
        ("HTTPS://NEWS.FEEDSITE.EXAMPLE/item?id=1", None),
        ("news.feedsite.example/item?p=2&id=1", None),
        ("http://" + H + "12#comments", 12),
        ("<https://" + H + "8>", 8),
        ("hello", None),
        ("", None),
        (None, None),
    ],
)
def test_item_ref(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(item_ref(F.col("t")).alias("id")).first()["id"]
    assert got == expected


def test_item_ref_reads_its_own_permalink(spark):
    ids = [0, 1, 7, 40004619, 9223372036854775807]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    back = df.select(item_ref(item_link(F.col("id"))).alias("r")).collect()
    assert [r["r"] for r in back] == ids


def _longest_prefix(title: str, budget: int) -> str:
    out = ""
    for ch in title:
        if len((out + ch).encode("utf-8")) > budget:
            break
        out += ch
    return out


@pytest.mark.parametrize(
    "title, kept_bytes",
    [("", 0), ("a" * 80, 80), ("a" * 81, 80), ("é" * 41, 80), ("a" * 79 + "é", 79),
     ("a" * 78 + "€", 78), ("a" * 77 + "\U0001F600", 77), ("  \t lead" + "x" * 90, 80)],
)
def test_fit_title_cases(spark, title, kept_bytes):
    got = spark.createDataFrame([(title,)], "t string").select(fit_title(F.col("t")).alias("f")).first()["f"]
    assert len(got.encode("utf-8")) == kept_bytes
    assert title.startswith(got)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=70), min_size=1, max_size=8))
def test_fit_title_is_the_longest_prefix(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r["f"] for r in df.select(fit_title(F.col("t"), 40).alias("f")).collect()]
    assert got == [_longest_prefix(t, 40) for t in titles]


def test_post_id_matches_md5_prefix(spark):
    rids = ["scheduled:top:t0000:2026-03-02 00:03:18.303240", "manual:c:1", "override:9", "é"]
    df = spark.createDataFrame([(r,) for r in rids], "r string")
    got = [r["p"] for r in df.select(post_id(F.col("r")).alias("p")).collect()]
    assert got == [int(hashlib.md5(r.encode("utf-8")).hexdigest()[:15], 16) for r in rids]


def test_origin_and_effective_url(spark):
    df = spark.createDataFrame([("manual:a:b", "", 5), ("override", " ", 6)], "r string, u string, i bigint")
    rows = df.select(origin_of(F.col("r")).alias("o"), effective_url(F.col("u"), F.col("i")).alias("e")).collect()
    assert [(r["o"], r["e"]) for r in rows] == [("manual", "https://" + H + "5"), ("override", " ")]
