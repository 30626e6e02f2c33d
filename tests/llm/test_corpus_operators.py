"""Corpus operators against brute force, exact round trips and planted cases. All texts are made up for the test."""

import base64
import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedrelay.llm import (
    decontamination,
    html_text,
    jaccard_join,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    token_counts,
    url_filters,
    warc_index,
)
from feedrelay.llm.word_bpe import WordEncoder

WORDS = [a + b for a in "ka lo mi ne pu ra si to ve wu".split() for b in "ba den fil gor hum jan kel les mor nit".split()]
ODD_TEXTS = [None, "", " \n\t", "one", "Ünïcode straße ﬁ 中文 👍", "x" * 50_000, "a b\x0bc\rd\n\n\na b", "\x00 nul"]


def prose(seed: int, words: int) -> str:
    choice = random.Random(seed)
    return " ".join(choice.choice(WORDS) + choice.choice(["", "", "", ",", ".", ".\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    plain = [prose(i, 20 + 7 * i) for i in range(30)]
    near = [re.sub(r"^\S+ \S+", f"changed start{i}", plain[20]) for i in range(6)]
    loops = [" ".join(["again and again we say the same thing"] * 9), "line one here\n" * 30]
    return plain + near + loops + [plain[3].upper(), plain[3], plain[4]] + ODD_TEXTS


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns named like those that the operators make."""
    rows = [(i, t, "x", i, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, words string, shard int, score string").repartition(3)


def test_quality_measures(docs, texts):
    for row in quality_rules.judge(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places: dict[tuple, list[int]] = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert tuple(row)[1:6] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        )
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_quality_filter_agrees_with_the_report(docs):
    kept = {r.doc_id for r in quality_rules.keep_good(docs).collect()}
    assert kept == {r.doc_id for r in quality_rules.judge(docs).where("kept").collect()}
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_similar_documents(docs, texts):
    words = [jaccard_join.plain_words(t) for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in words]
    links = {(a, b) for a in range(len(sets)) for b in range(len(sets)) if a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    found = {r.doc_id: r for r in jaccard_join.similar_documents(docs).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: sum(a == i for a, _ in links) for i in range(len(texts))}
    assert all(found[a].class_id == found[b].class_id <= a for a, b in links)


def test_one_row_stays_of_each_class_whatever_the_ids(spark):
    one, two, three = (prose(700 + i, 60) for i in range(3))
    rows = [(None, one), (None, one), (None, one + " end"), (5, two), (5, two), (5, three), (1, two + " end")]
    kept = jaccard_join.first_of_each_class(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[:20]) for r in kept) == sorted([(0, one[:20]), (1, two[:20]), (5, three[:20])])


def test_large_branches_are_dealt_in_blocks(docs, monkeypatch):
    whole = sorted(map(tuple, jaccard_join.similar_documents(docs).collect()))
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 2)
    assert sorted(map(tuple, jaccard_join.similar_documents(docs).collect())) == whole


def test_leaks(spark, docs):
    items = [(0, prose(900, 40)), (1, prose(901, 25)), (2, None), (3, "ka")]
    rows = [(500, prose(1, 300) + " " + items[0][1].upper() + " " + prose(2, 90)), (501, prose(3, 400)), (502, items[1][1])]
    both = docs.select("doc_id", "text").unionAll(spark.createDataFrame(rows, "doc_id bigint, text string"))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(both, benchmark).collect()} == {(500, 0), (502, 1)}
    assert decontamination.without_leaks(both, benchmark).count() == both.count() - 2
    assert decontamination.leaks(both, benchmark.limit(0)).count() == 0


def test_items_quoted_without_their_last_sentence():
    question, answer = " ".join(WORDS[:12]), " ".join(WORDS[20:60])
    index = decontamination.ItemIndex([f"{question}. {answer}.", *(prose(i, 30) for i in range(40))])
    text = " ".join(["other"] * 300 + [question] + ["words"] * 300)
    found = index.matches(index.numbers(decontamination.plain_words(text)), 0.5, 0.5)
    assert {item: overlaps for item, (_, *overlaps) in found.items()} == {0: [1.0, 0.0]}
    half = text.replace(" ".join(WORDS[6:12]), "")
    assert not index.matches(index.numbers(decontamination.plain_words(half)), 0.5, 0.5)


def test_block_max_search_finds_what_full_scoring_finds():
    index = decontamination.ItemIndex([prose(i, 12) for i in range(150)])
    choice = random.Random(5)
    for _ in range(200):
        terms = choice.sample(sorted(index.postings), 30)
        scores = dict.fromkeys(range(150), 0.0)
        for term in terms:
            for item, share in zip(index.postings[term].items, index.postings[term].shares):
                scores[item] += share
        for least in (0.2, 0.4, 0.6):
            assert [i for i, _ in index.search(terms, least)] == [i for i, s in scores.items() if s >= least]


def test_classifier_on_held_out_documents(spark):
    rows = [(i, prose(i, 150) + (" BUY!! NOW!! | $$$ |" * 30 if i % 4 == 0 else ""), int(i % 4 > 0)) for i in range(400)]
    both = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    scored = quality_classifier.score_documents(both.drop("quality"), both.drop("text")).where("held_out").join(both, "doc_id").collect()
    assert len(scored) > 50
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.95
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id bigint, text string")
    assert all(0 <= r.score <= 1 for r in quality_classifier.score_documents(odd, both.drop("text")).collect())


def test_packing_keeps_every_token(docs, texts):
    path = packing.default_vocabulary()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = sorted(packing.pack_documents(docs, path).collect(), key=lambda r: (r.doc_id, r.start))
    for number, text in enumerate(texts):
        ids = b"".join(bytes(p.token_ids) for p in pieces if p.doc_id == number)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    ends: dict[int, int] = {}
    for piece in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert piece.offset == ends.get(piece.sequence_id, 0)
        ends[piece.sequence_id] = piece.offset + piece.length
    assert max(ends.values()) <= packing.CAPACITY


def test_word_encoder_on_odd_characters():
    path = packing.default_vocabulary()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    encoder, choice = WordEncoder(open(path, encoding="utf-8").read()), random.Random(2)
    alphabet = [*"abXY 01'.\n\t\x0b\x00‍　ßİΣςÉﬁ中👍", "'s", "'LL", "</w>", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(choice.choices(alphabet, k=choice.randint(0, 25)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_shards(docs, texts, tmp_path):
    written = sharding.with_slots(sharding.write_shards(docs, str(tmp_path / "shards"), bucket_bytes=2_000)).collect()
    assert sorted(r.doc_id for r in written) == list(range(len(texts)))
    assert all(r.text == texts[r.doc_id] for r in written)
    for shard in range(8):
        assert sorted(r.slot for r in written if r.shard == shard) == list(range(sum(r.shard == shard for r in written)))
    grown = docs.select(sharding.shard_of(F.col("doc_id"), 8), sharding.shard_of(F.col("doc_id"), 9)).collect()
    assert all(after in (before, 8) for before, after in grown)


def test_archive_round_trip(spark, tmp_path):
    rows = [(i, f"https://Host{i % 3}.example.org/a?{i}", f"<p>{i % 7} é") for i in range(60)]
    rows += [(90, None, None), (91, "no scheme \n", ""), (92, "https://x.example", ""), (-5, "https://x.example", "minus")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    archive = warc_index.Archive.write(pages, str(tmp_path / "archive"), block_captures=4)
    found = {r.page_id: r for r in archive.read(pages).collect()}
    payloads = {i: (html or "").encode() for i, _, html in rows}
    first = {payload: min(i for i in payloads if payloads[i] == payload) for payload in payloads.values()}
    assert found.keys() == payloads.keys()
    for i, payload in payloads.items():
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[i].payload_bytes == len(payload)
        assert found[i].refers_to == (None if first[payload] == i else first[payload])
        assert bytes(found[i].payload) == (payload if first[payload] == i else b"")
    assert archive.read(spark.createDataFrame([("https://absent.example/", 1)], "url string, page_id bigint")).count() == 0


def test_url_verdicts(spark):
    urls = {
        "https://a.example.net/en/1": ("example.net/en/", "allow"), "https://b.NET/x": ("net/", "block"), "https://b.net": (None, "allow"),
        "http://example.com/de/?q": ("example.com/de/", "block"), "http://notexample.com/de/": (None, "allow"), None: (None, "allow"),
        "casino": (None, "allow"), "https://casinowin.example.org/en/5": (None, "block"), "https://garden.example.org/en/9": (None, "allow"),
    }
    rows = [(i, url, "<title>Garden news</title>") for i, url in enumerate(urls)]
    rows += [(100 + i, f"https://casino-win{i}.example.org/en/{i}", None) for i in range(9)]
    rows += [(200 + i, f"https://garden{i}.example.org/en/{i}", None) for i in range(60)]
    judged = {r.page_id: (r.rule, r.verdict) for r in url_filters.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert [judged[i] for i in range(len(urls))] == list(urls.values())


def test_rare_words_count_among_many(spark):
    filler = ["".join(letters) for letters in itertools.islice(itertools.product("bcdfghjklmnp", repeat=5), 100_001)]
    rows = []
    for i in range(0, len(filler), 500):
        part = filler[i : i + 500]
        rows += [(-1, "https://a.org/" + "/".join(part), f"<title>{' '.join(part)}</title>"), (-1, "https://casino.org/" + "/".join(part), None)]
    rows += [(0, "https://escort.org/", None)] + [(1, "https://garden.org/", None)] * 600
    judged = url_filters.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert {(r.page_id, r.verdict) for r in judged.where("page_id >= 0").collect()} == {(0, "block"), (1, "allow")}


def test_visible_text():
    page = """<head><title>no</title><style>.ad{display:none}</style></head><h1>Big  title</h1><p>One <b>two</b>
    <p>Three<br>four &amp; five<ul><li>a<li>b<ol><li>c</ol></ul><div class=ad>no</div><p hidden>no</p><i style="display:none">no</i>
    <table><tr><th>Name<th>N<tr><td>alpha<td>1</table><script>no</script>end"""
    assert html_text.visible_text(page).split("\n") == [
        "Big title", "", "One two", "", "Three", "four & five", "", "- a", "- b", "  1. c", "", "Name   N", "alpha  1", "", "end"
    ]
    assert html_text.visible_text(None) is None
    assert [html_text.visible_text(t) for t in ("", "<", "a < b", "<p>" * 20_000)] == ["", "<", "a < b", ""]


def test_quotes_within_unquoted_values():
    page = "<p><img alt=Bob's>First.</p><p title = 'a > b'>Second.</p><a href=/?q='x>It's</a> third."
    assert html_text.visible_text(page).split("\n") == ["Bob'sFirst.", "", "Second.", "", "It's third."]


def test_style_rules_of_other_media():
    page = """<style>@media print { nav, .side { display:none } } @media (max-width: 600px) { p { display:none } }
    @media screen and (min-width: 40em) { .narrow { display:none } .wide { display:block } } .gone { display:none }</style>
    <style media=print>h1 { display:none }</style><h1>Head</h1><nav>Menu</nav><div class=side>Side</div><p>Text</p><div class=narrow>no</div><div class=gone>no</div>"""
    assert html_text.visible_text(page).split() == ["Head", "Menu", "Side", "Text"]


def test_labels_of_drawings():
    page = """<p>See <svg><title>no</title><defs><text>no</text></defs><title/><desc>no</desc><path d="M0"/><text>May</text><text>June</text>
    <text display="none">no</text></svg> here</p>"""
    assert html_text.visible_text(page).split() == ["See", "May", "June", "here"]


def test_tokens_by_section(spark, docs, texts):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counted = token_counts.count_tokens(docs, path).groupBy("doc_id").agg(F.sum("tokens"), F.sum("length"), F.count("*")).collect()
    encoder = token_counts.SpanEncoder(open(path, encoding="ascii").read())
    for number, tokens, length, sections in counted:
        text = texts[number] or ""
        assert (tokens, length) == (len(encoder.ends(text)), len(text.encode()))
        assert sections == max(len(re.findall(r"[^\n]*\n|[^\n]+$", text)), 1)
    crossing = token_counts.tokens_by_section(np.array([2, 6, 9]), np.array([0, 3, 9]))  # 1 of 4 bytes in the first
    assert crossing.tolist() == [1, 2]
