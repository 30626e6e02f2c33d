"""Hard negatives against a comparison of all pairs. All vectors are made up for the test."""

import math

import numpy as np
import pytest

from feedrelay.llm import hard_negatives as hard
from feedrelay.llm.cover_tree import CoverTree

SCHEMA = "vec_id bigint, label int, embedding array<float>, score int, block string"


def expected(rows: list[tuple], anchors: set[int], wanted: int = 5) -> set[tuple]:
    kept = {}
    for vec_id, label, vector in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        kept[vec_id] = min(kept.get(vec_id, whole), whole)
    out = set()
    for anchor in anchors & kept.keys():
        label, query = kept[anchor]
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i, own) for i, (own, v) in kept.items() if i != anchor)
        for positive, i, _ in [s for s in scores if s[2] == label][:wanted]:
            found = [(-s, k) for s, k, own in scores if own != label and 80 * -positive <= 100 * -s <= 100 * -positive][:wanted]
            out |= {(anchor, i, rank, k, -positive, s) for rank, (s, k) in enumerate(found, 1)}
    return out


def made_up_rows(seed: int) -> list[tuple]:
    random_rows = np.random.default_rng(seed)
    vectors = random_rows.normal(size=(900, 12))
    vectors[200:400] = vectors[7] + 0.02 * random_rows.normal(size=(200, 12))
    vectors[400:600] = vectors[9]  # one vector many times: ties
    vectors[600:620] *= 50
    rows = [(i, int(random_rows.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None, [1.0] * 12), (901, 1, None), (902, 1, [None] + [1.0] * 11), (903, 1, [float("nan")] * 12), (904, 1, [float("inf")] + [0.0] * 11)]
    return rows + [(905, 99, [1.0] * 12), (906, 2, [1.0, 2.0]), (907, 2, []), (5, 3, [0.5] * 12), rows[10], (None, 1, [1.0] * 12)]


@pytest.mark.parametrize("small_block", [50, 100_000])
def test_negatives_equal_a_comparison_of_all_pairs(spark, monkeypatch, small_block):
    monkeypatch.setattr(hard, "SMALL_BLOCK", small_block)
    rows = made_up_rows(small_block)
    anchors = set(range(0, 910, 9)) | {5, 907, 12345}
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    found = hard.hard_negatives(vectors, spark.createDataFrame([(a,) for a in anchors], "vec_id bigint")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(rows, anchors)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, 1, [1.0], 1, "x")], SCHEMA)
    assert hard.hard_negatives(none, one).count() == 0
    assert hard.hard_negatives(one, none).count() == 0
    assert hard.hard_negatives(one, one).count() == 0


def test_bounds_hold_for_all_points_below_a_node():
    random_points = np.random.default_rng(2)
    points = random_points.integers(-300, 300, (3000, 5))
    points[500:900] = points[3]
    tree, queries = CoverTree(points), random_points.integers(-300, 300, (20, 5))
    assert sorted(tree.order) == list(range(3000))
    low, high = np.full((20, 1), 20_000.0), np.full((20, 1), 40_000.0)
    starts, ends, bounds = tree.leaves(queries, low, high)
    for query, bound in zip(queries, bounds):
        seen = np.zeros(3000, dtype=bool)
        for start, end, most in zip(starts, ends, bound):
            rows = tree.order[start:end]
            seen[rows] = most > -np.inf
            assert most == -np.inf or (points[rows] @ query).max() <= most
        products = points @ query
        assert seen[(products >= 20_000) & (products <= 40_000)].all()
        assert not seen.all()
