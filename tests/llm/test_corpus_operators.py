"""Operators over whole corpora against brute force and held-out rows, on documents made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from touchline.llm import components, decontaminate, language_model, mixing, quality, simhash

WORDS = "the of and river stone table morning light paper garden window quiet north market seven".split()
DOCUMENT = "doc_id long, text string"


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing"]) for _ in range(n))


def _plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _plain_groups(prints: list[int], most: int) -> list[int]:
    """For each fingerprint the index of the first one that it reaches."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= most:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("common", [1000, 20, 1])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(simhash, "COMMON", common)
    rng = random.Random(1)
    texts = [None, "", "one", "One", *(_prose(rng, 200) for _ in range(20))]
    for text in texts[4:14]:
        words = text.split()
        for _ in range(4):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENT).withColumn("fingerprint", F.lit("clash"))
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [_plain_simhash(text) for text in texts]
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component for i in range(len(texts))] == _plain_groups(prints, simhash.MAX_BITS)


def test_links_of_crowded_keys_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(300)}
    prints = sorted(prints | {rng.getrandbits(64) for _ in range(50)})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = simhash.fingerprint_links(frame)
    assert links.where("bit_count(a ^ b) > 3").count() == 0
    named = {r.node: r.component for r in components.connected_components(links).collect()}
    expected = _plain_groups(prints, simhash.MAX_BITS)
    groups: dict = {}
    for i, p in enumerate(signed):
        groups.setdefault(expected[i], set()).add(named.get(p, p))
    assert all(len(names) == 1 for names in groups.values())
    assert len(set().union(*groups.values())) == len(groups)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, 101 + i) for i in range(30)]
    links = spark.createDataFrame([*path, *star, (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 131)}}
    assert components.connected_components(links.limit(0)).count() == 0


ITEM = "in which year did the old harbour town first open its great stone library to every visitor from abroad"


def _replaced(every: int) -> str:
    return " ".join("other" if i % every == every - 1 else word for i, word in enumerate(ITEM.split()))


def test_benchmark_passages_tolerate_replaced_words(spark):
    rng = random.Random(3)
    around = [_prose(rng, 50) for _ in range(2)]
    texts = {
        1: ITEM,
        2: f"{around[0]} {ITEM.upper().replace(' ', ', ')} {around[1]}",
        3: f"{around[0]} {_replaced(5)} {around[1]}",
        4: f"{around[0]} {_replaced(4)}",
        5: f"{around[0]} {_replaced(2)} {around[1]}",
        6: around[0],
        7: None,
        8: "in which year did the old",
    }
    docs = spark.createDataFrame([*texts.items(), (1, ITEM)], DOCUMENT).withColumn("item_id", F.lit(0))
    items = [(10, ITEM), (10, ITEM), (11, None), (12, "too short to tell"), (13, _prose(random.Random(9), 40))]
    found = decontaminate.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 10), (2, 10), (3, 10), (4, 10)]
    assert decontaminate.find_benchmark_passages(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0


@pytest.mark.parametrize("n", range(decontaminate.EQUAL, decontaminate.WINDOW + 1))
def test_seeds_reach_passages_wherever_words_are_replaced(n):
    words = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    first = np.array([0, n])
    seeds = lambda hashes: {pair for at, seed in decontaminate.seeds(hashes, first) for pair in zip(at.tolist(), seed.tolist())}
    item = seeds(words)
    for places in combinations(range(n), n - decontaminate.EQUAL):
        changed = words.copy()
        changed[list(places)] += np.uint64(1)
        assert item & seeds(changed), places


def test_likelihoods_equal_counting_and_gain_from_context(spark):
    rng = random.Random(4)
    phrases = [" ".join(rng.sample(WORDS, 4)) for _ in range(12)]
    texts = [" ".join(rng.choice(phrases) for _ in range(12)) for _ in range(300)] + [None, "", "Unseen wordsonly"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENT)
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    tokens = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(token for i, one in enumerate(tokens) if i % 3 for token in one)
    pairs = Counter(pair for i, one in enumerate(tokens) if i % 3 for pair in zip([None, *one], one))
    total, distinct = counts.total(), len(counts)
    for i, one in enumerate(tokens):
        base = sum(math.log10((counts[token] + 1) / (total + distinct + 1)) for token in one)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert (got[i].n_tokens, got[i].n_known) == (len(one), sum(counts[token] > 0 for token in one))
        assert got[i].train_tokens == total
        state, score = None, 0.0
        for token in one:
            share = counts[token] + 1
            seen = pairs[state, token] + language_model.PRIOR * share / (total + distinct + 1)
            score += math.log10(seen / (counts[state] + language_model.PRIOR))
            state = token
        assert math.isclose(got[i].score, score, rel_tol=1e-9)
    held_out = [got[i] for i in range(0, 300, 3)]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)


def test_automaton_probabilities_sum_to_one(spark):
    rng = random.Random(5)
    grams = language_model.Grams.of(pa.chunked_array([[_prose(rng, 60) for _ in range(60)], [None, ""]]))
    counts = np.bincount(np.concatenate([grams.word, grams.pair]))
    distinct, total = len(set(grams.word.tolist())), len(grams.word)
    automaton = language_model.Automaton.of(grams, counts, total, distinct)
    assert automaton.arcs
    unseen = 1 / (total + distinct + 1)
    words = sorted(set(grams.word.tolist()))
    for state in words:
        seen = sum(10 ** automaton.score([word], state) for word in words)
        assert 1 - unseen - 1e-9 <= seen <= 1 + 1e-9


@pytest.mark.parametrize("fan_out", [256, 8, 3])
def test_blocks_do_not_change_likelihoods(spark, monkeypatch, fan_out):
    monkeypatch.setattr(language_model, "FAN_OUT", fan_out)
    rng = random.Random(8)
    texts = [_prose(rng, rng.randint(1, 80)) for _ in range(200)] + [None, "", ""]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], DOCUMENT)
    whole = sorted(language_model.score_texts(docs, F.col("doc_id") % 4 != 0).collect())
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 5000)
    parts = sorted(language_model.score_texts(docs, F.col("doc_id") % 4 != 0).collect())
    assert len(whole) == len(parts) == 204
    for a, b in zip(whole, parts):
        assert a[:5] == b[:5] and math.isclose(a.score, b.score, rel_tol=1e-9)


def test_twice_the_blocks_ask_twice_the_rows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FAN_OUT", 4)
    hashes = np.sort(np.random.default_rng(3).integers(0, 2**64, 300, np.uint64))
    for askers in (16, 32):
        sent = [language_model._send(i, 0, hashes, np.full(300, i), [4]) for i in range(askers)]
        assert sum(map(len, sent)) == 4 * askers
        asked = spark.createDataFrame(pa.concat_tables(sent).to_pandas(), language_model.ASKED)
        answers = language_model.count_everywhere(asked, askers, [4]).collect()
        assert sorted((r.asker, r.range) for r in answers) == [(i, part) for i in range(askers) for part in range(4)]
        for r in answers:
            assert set(language_model._unpack(r.counts, r["size"]).tolist()) == {askers * (askers - 1) // 2}


def test_no_training_rows_score_zero(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], DOCUMENT)
    rows = language_model.score_texts(docs, F.lit(False)).collect()
    assert [(r.base_score, r.score, r.n_known) for r in rows] == [(0, 0, 0)] * 2


def test_quality_of_held_out_documents(spark):
    rng = random.Random(6)
    good = [(i, _prose(rng, rng.randint(5, 200)).capitalize() + ".", 1) for i in range(0, 900, 2)]
    bad = [(i, " ".join(w.upper() + "!!" for w in _prose(rng, rng.randint(5, 200)).split()), 0) for i in range(1, 300, 2)]
    rows = spark.createDataFrame([*good, *bad], "doc_id long, text string, quality int")
    labels = rows.where("doc_id % 5 != 0").select("doc_id", "quality")
    scored = quality.score_quality(rows.select("doc_id", "text"), labels).join(rows.where("doc_id % 5 = 0"), "doc_id")
    results = scored.collect()
    assert len(results) == 120
    assert sum(r.predicted == r.quality for r in results) >= 118
    assert all(0 <= r.score <= 1 for r in results)


def test_quality_without_two_kinds_of_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (None, "")], DOCUMENT)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.score_quality(docs, none).collect()] == [1.0] * 3
    zeros = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, quality int")
    assert [r.score for r in quality.score_quality(docs, zeros).collect()] == [0.5] * 3


def test_isotonic_pools_violators():
    x, y = quality.isotonic(np.arange(5.0), np.array([0, 1, 0, 1, 1.0]), np.ones(5))
    assert y.tolist() == [0, 0.5, 1] and x.tolist() == [0, 1.5, 3.5]


def test_shares_stop_at_twice_a_source():
    sizes = {"a": 100, "b": 100, None: 1000}
    target = mixing.share_words(sizes, {"a": 5, "b": 1, None: 1}, 1000)
    assert target == {"a": 200, "b": 200, None: 600}
    assert mixing.share_words({}, {}, 0) == {}


def test_mix_meets_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 50)
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), int(rng.lognormvariate(4, 1))) for i in range(2000)]
    rows += [(None, "a", None), (5000, "b", 0), (5000, "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("copies", F.lit("clash"))
    mixed = mixing.mix_sources(docs, {"a": 1, "b": 3, None: 1})
    got = sorted(mixed.collect(), key=str)
    assert got == sorted(mixing.mix_sources(docs.repartition(5), {"a": 1, "b": 3, None: 1}).collect(), key=str)
    assert len(got) == len(rows) and {r.copies for r in got} <= {0, 1, 2}
    for source in ("a", "b", None):
        some = [r for r in got if r.source == source]
        taken = sum(r.copies * (r["size"] or 0) for r in some)
        assert taken == pytest.approx(some[0].target, rel=0.005)
    assert mixing.mix_sources(docs.limit(0), {}).count() == 0


def test_order_of_rows_does_not_change_copies():
    rng = np.random.default_rng(9)
    for _ in range(20):
        rows = pa.table({"size": np.array([100.0] + [3.0] * 39), "fraction": np.full(40, 0.37), "chance": rng.random(40)})
        results = []
        for order in (np.arange(40), rng.permutation(40)):
            settled = mixing._settle_group(rows.take(pa.array(order)), True)
            results.append(dict(zip(order.tolist(), settled["fraction"].to_pylist())))
        assert results[0] == results[1]


def test_pivotal_rounding_keeps_expected_copies():
    rng = np.random.default_rng(8)
    size, fraction = np.array([9.0, 5, 4, 2, 1, 7]), np.array([0.5, 0.2, 0.9, 0.4, 0.7, 0.3])
    rounds = np.array([mixing.settle(size, fraction, rng.random(6)) for _ in range(20000)])
    assert np.allclose(rounds @ size, fraction @ size)
    assert ((rounds > 1e-9) & (rounds < 1 - 1e-9)).sum(axis=1).max() <= 1
    assert np.allclose(rounds.mean(axis=0), fraction, atol=0.02)
