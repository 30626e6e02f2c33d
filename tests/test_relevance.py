"""What the relevance model learns. All titles are made up for the test."""

import random

from feedrelay.plans import jobs
from feedrelay.plans.relevance import story_relevance

POSTS = "title string, category string, user_name string"


def test_a_telling_word_divides_the_stories(spark):
    choice, words = random.Random(1), [f"w{i}" for i in range(400)]
    posts = []
    for i in range(6000):
        tech = i % 5 != 0
        title = choice.choices(words, k=6) + ["sparse"] * tech
        choice.shuffle(title)
        posts.append((" ".join(title), "tech" if tech else choice.choice(["music", "Tech", "tech "]), choice.choice(["ann", "bo"])))
    posts += [("w1 w2 sparse", "music", "relaybot")] * 3000  # the curator's own posts teach nothing
    stories = [(i, " ".join(choice.choices([*words, "unseen"], k=5) + ["sparse"] * (i % 2))) for i in range(300)] + [(300, ""), (301, "w1"), (302, "w1")]
    current = spark.createDataFrame(stories, "item_id bigint, title string")
    ledger = spark.createDataFrame(posts, POSTS)
    found = {r["item_id"]: r["relevance"] for r in story_relevance(ledger, current).collect()}
    assert len(found) == len(stories) and all(0 <= r <= 1 for r in found.values())
    with_word, without = [[found[i] for i in range(300) if i % 2 == k] for k in (1, 0)]
    assert sum(with_word) / len(with_word) - sum(without) / len(without) > 0.8
    assert found[301] == found[302]
    assert found == {r["item_id"]: r["relevance"] for r in story_relevance(ledger.repartition(7), current.repartition(3)).collect()}


def test_nothing_to_learn_from(spark):
    current = spark.createDataFrame([(1, "a")], "item_id bigint, title string")
    assert story_relevance(spark.createDataFrame([("a", "tech", "relaybot")], POSTS), current).first()["relevance"] is None
    only = story_relevance(spark.createDataFrame([("a", "tech", "ann")], POSTS), current).first()["relevance"]
    assert 0.5 < only < 1


def test_every_story_gets_a_score(spark, data_root):
    rows = jobs.story_relevance(spark, f"{data_root}/sf0.01")
    assert rows.count() == jobs.story_current(spark, f"{data_root}/sf0.01").count()
    assert rows.where("relevance is null or relevance < 0 or relevance > 1").count() == 0
