"""Near-duplicate vectors and hard negatives against comparing every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import embedding_copies, hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, n_links string"


def close_vectors(seed: int, groups: int, size: int, length: int = 32) -> np.ndarray:
    """Random directions, with `size` slightly different vectors around each."""
    rng = np.random.default_rng(seed)
    centre = np.repeat(rng.normal(size=(groups, length)), size, 0)
    return (centre + rng.normal(scale=0.15, size=centre.shape)).astype(np.float32)


def test_links_and_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_copies, "BLOCK", 7)
    vectors = close_vectors(1, 12, 20)
    rows = [(100 - n, v.tolist(), 0, "x") for n, v in enumerate(vectors[:100])]
    rows += [(1000 + n, v.tolist(), 0, "x") for n, v in enumerate(vectors[100:])]
    rows += [rows[3], (7000, rows[3][1], 0, "x"), (7001, [2 * x for x in rows[3][1]], 0, "x")]
    alone = [None, [], [0.0] * 32, [0.0] * 32, [math.nan] * 32, [math.inf] + [1.0] * 31, [None] + [1.0] * 31, [1.0]]
    rows += [(8000 + n, v, 0, "x") for n, v in enumerate(alone)]
    found = embedding_copies.near_vectors(spark.createDataFrame(rows, ROWS)).collect()

    usable = [(i, np.array(v, float)) for i, v, *_ in rows if i < 8000]
    unit = np.array([v / np.linalg.norm(v) for _, v in usable])
    linked = unit @ unit.T >= embedding_copies.LEAST_COSINE
    reach = linked.copy()
    for _ in range(8):
        reach = reach.astype(float) @ reach > 0
    ids = np.array([i for i, _ in usable])
    want = [(int(i), int(linked[n].sum()) - 1, int(ids[reach[n]].min())) for n, i in enumerate(ids)]
    want += [(8000 + n, 0, 8000 + n) for n in range(len(alone))]
    assert sorted(map(tuple, found)) == sorted(want)


def test_pairs_at_the_least_cosine_share_a_bucket():
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.9 * a + math.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1, keepdims=True)
    for hashes in (embedding_copies.hashes_for(10**n, 64) for n in (3, 6, 9)):
        one, other = (embedding_copies.bucket_keys(x, hashes) for x in (a, b))
        assert np.mean([len(np.intersect1d(*keys)) > 0 for keys in zip(one, other)]) > 0.95


def all_negatives(rows: list[tuple], every: int) -> list[tuple]:
    """Every anchor's positives and negatives from all scores."""
    found = []
    for anchor in rows:
        if anchor[0] % every:
            continue
        score = lambda row: sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(anchor[1], row[1]))
        ranked = sorted(((-score(row), row[0], row[2]) for row in rows if row is not anchor))
        for worse, positive, _ in [r for r in ranked if r[2] == anchor[2]][:5]:
            near = [r for r in ranked if r[2] != anchor[2] and 50 * -worse <= 100 * -r[0] <= 95 * -worse]
            found += [(anchor[0], positive, n, i, -worse, -s) for n, (s, i, _) in enumerate(near[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [9, 10_000])
def test_negatives_equal_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    vectors = close_vectors(3, 6, 12, 8) / 4
    rows = [(n, v.tolist(), n % 3, "x") for n, v in enumerate(vectors)]
    # equal scores, also at the last place
    rows += [(n, rows[n % 5][1], n % 2, "x") for n in range(100, 130)]
    odd = [(200, None, 1, "x"), (205, [None] * 8, 1, "x"), (210, [math.nan] * 8, 1, "x"), (215, rows[0][1], None, "x")]
    table = spark.createDataFrame(rows + odd + [(None, rows[0][1], 1, "x")], ROWS)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    want = all_negatives(rows, 5)
    assert want and sorted(map(tuple, found)) == want


def test_lists_are_left_once_no_better_row_can_come():
    vectors = np.full((1000, 4), -100.0)
    vectors[::50] = 200.0
    lists = hard_negatives.SortedLists(vectors)
    everything = np.array([-np.inf]), np.array([np.inf])
    scores = lists.search(np.array([1.0, 2.0, 3.0, 4.0]), np.ones(1000, bool), *everything, 3)
    assert np.isfinite(scores[::50]).all() and np.isinf(scores).sum() > 900


def test_no_rows_give_no_rows(spark):
    nothing = spark.createDataFrame([], ROWS)
    assert embedding_copies.near_vectors(nothing).collect() == []
    assert hard_negatives.hard_negatives(nothing, F.col("vec_id") == 0).collect() == []
