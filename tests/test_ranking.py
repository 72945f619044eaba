"""The skew-safe numbering equals a plain window, also when one group dominates."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import normalise
from touchline.operators.ranking import Order, number_rows
from touchline.operators.reports import number_distinct


def test_numbering_matches_window_with_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):  # one group holds most rows, a few small ones, and a null group
        group = "hot" if i % 10 else rng.choice(["a", "b", None])
        rows.append((group, rng.randint(0, 30), rng.choice([None, 1, 2]), f"t{i:05d}"))
    df = spark.createDataFrame(rows, "g string, points int, gd int, team string").repartition(7)
    order = [F.col("points").desc(), F.col("gd").desc_nulls_first(), F.col("team").asc()]
    got = number_rows(df, ["g"], {"pos": Order({"points": order[0], "gd": order[1]}, order[2:])})
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long"))
    assert normalise(got.select(*want.columns).collect()) == normalise(want.collect())


def test_several_orders_at_once(spark):
    rows = [("g" if i % 5 else None, i % 7, i % 3 or None, f"t{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "g string, a int, b int, team string")
    a, b, team = F.col("a").desc(), F.col("b").asc_nulls_last(), F.col("team").asc()
    got = number_rows(df, ["g"], {"one": Order({"a": a, "b": b}, [team]), "two": Order({"b": b}, [team])})
    group = Window.partitionBy("g")
    want = df.withColumns(
        {"one": F.row_number().over(group.orderBy(a, b, team)), "two": F.row_number().over(group.orderBy(b, team))}
    )
    assert normalise(got.collect()) == normalise(want.collect())


def test_distinct_names_are_numbered(spark):
    df = spark.createDataFrame([(f"n{i % 50:03d}",) for i in range(200)] + [("",), (None,)], "name string")
    got = [tuple(r) for r in number_distinct(df, "name").orderBy("position").collect()]
    assert got == [(1, "")] + [(i + 2, f"n{i:03d}") for i in range(50)]


def test_rows_are_worked_out_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(value):
        calls.add(1)
        return value

    df = spark.range(100).select(F.lit("g").alias("g"), counted(F.col("id").cast("int")).alias("points"), "id")
    got = number_rows(df, ["g"], {"pos": Order({"points": F.col("points").desc()}, [F.col("id").asc()])})
    assert {(r.id, r.pos) for r in got.collect()} == {(i, 100 - i) for i in range(100)}
    assert calls.value == 100
