"""Stages of the corpus pipeline, each on small tables made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = "the of and river stone table morning light paper garden window quiet north market seven".split()
ITEM = "in which year did the old harbour town first open its great stone library to every visitor from abroad"
# a made-up credential
SECRET = "password=hunter2hunter2"


def _prose(rng: random.Random, n: int = 60) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing"]) for _ in range(n)).capitalize() + "."


def _documents(spark, texts: list[tuple]):
    rows = [(i, text, "en", "web", len(text) if text is not None else None) for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA).withColumn("text_2", F.lit("kept"))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, int(i % 3 > 0)) for i in range(300)]
    schema = "doc_id long, quality int, toxic int"
    spark.createDataFrame([(*row, 0) for row in labels], schema).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_empty_tables_pass_every_stage(spark, tables, stage):
    docs = _documents(spark, [(1, "x")]).limit(0)
    assert stage(spark, docs, tables).count() == 0


def test_bad_documents_go(spark, tables):
    rng = random.Random(1)
    texts = [(i, _prose(rng) if i % 3 else _prose(rng).upper().replace(" ", "!! ")) for i in range(300)]
    docs = _documents(spark, [*texts, texts[1], (None, texts[1][1]), (400, None), (400, "")])
    kept = pipeline.keep_good(spark, docs, tables)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert all(ids[i] == (1 + (i == 1) if i % 3 else 0) for i in range(300))
    assert ids[None] == 1


def test_one_of_each_group_stays(spark, tables):
    rng = random.Random(2)
    long = _prose(rng, 400)
    near = long.replace(long.split()[200], "changed", 1)
    alone = [(10 + i, _prose(rng)) for i in range(5)]
    docs = _documents(spark, [(1, long), (1, long), (2, long), (3, near), (4, None), (5, ""), (None, long), *alone])
    kept = pipeline.keep_one_of_each(spark, docs, tables)
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(t for t in texts if t not in (long, near)) == sorted(["", *(t for _, t in alone)])
    assert len(texts) == 2 + len(alone)


def test_rows_that_differ_in_nulls_alone_have_keys_of_their_own(spark):
    rows = spark.createDataFrame([("x", None), (None, "x"), (None, None), ("x", None)], "a string, b string")
    assert sorted(r.n for r in rows.groupBy(pipeline.row_key(rows)).agg(F.count("*").alias("n")).collect()) == [1, 1, 2]


def test_benchmark_passages_go(spark, tables):
    rng = random.Random(3)
    clean = [(1, _prose(rng)), (1, None), (2, ""), (None, _prose(rng))]
    docs = _documents(spark, [*clean, clean[0], (3, f"{_prose(rng)} {ITEM} {_prose(rng)}"), (None, ITEM)])
    kept = pipeline.drop_benchmark_passages(spark, docs, tables)
    assert kept.columns == docs.columns
    assert sorted(str((r.doc_id, r.text)) for r in kept.collect()) == sorted(map(str, [*clean, clean[0]]))


def test_secrets_are_hidden(spark, tables):
    docs = _documents(spark, [(1, f"a {SECRET} b"), (1, f"a {SECRET} b"), (2, None), (3, ""), (None, "clean")])
    kept = pipeline.hide_secrets(spark, docs, tables)
    assert kept.schema == docs.schema
    got = sorted(str((r.doc_id, r.text, r.n_chars)) for r in kept.collect())
    hidden = (1, "a [REDACTED] b", 14)
    assert got == sorted(map(str, [hidden, hidden, (2, None, None), (3, "", 0), (None, "clean", 5)]))


def test_mix_copies_rows_whole(spark, tables):
    rng = random.Random(4)
    texts = [(i, _prose(rng, rng.randint(1, 40))) for i in range(300)]
    repeated = [(7, "the same row again and again")] * 2500
    docs = _documents(spark, [*texts, *repeated, (None, None), (8, "")]).withColumn("size", F.lit("clash"))
    mixed = pipeline.mix(spark, docs, tables).collect()
    words = sum(len(text.split()) for _, text in [*texts, *repeated])
    assert sum(len((r.text or "").split()) for r in mixed) == pytest.approx(1.5 * words, abs=10)
    times = Counter((r.doc_id, r.text) for r in mixed)
    assert times[repeated[0]] <= 5000 and all(times[one] in (1, 2) for one in texts)
    assert all(r["size"] == len((r.text or "").split()) and r.copy in (1, 2) and r.text_2 == "kept" for r in mixed)
    assert set(times) <= {*texts, repeated[0], (None, None), (8, "")}
