"""Column functions on hand-worked values, including the awkward ones."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from touchline.functions import (
    month_label,
    parse_date_lenient,
    parse_date_strict,
    previous_season,
    rounded_ratio,
    season_code,
    surrogate_key,
    to_goals,
    week_label,
)


def test_dates_strict_and_lenient(spark):
    texts = ["05/03/25", "05/03/2025", "5/3/2025", "05/03/95", "05/03/69", "29/02/00", "31/02/2025", None,
             "2025-03-05", " 05/03/25"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["s"], r["l"]) for r in df.select("t", parse_date_strict("t").alias("s"),
                                                     parse_date_lenient("t").alias("l")).collect()}
    d = dt.date
    assert got["05/03/25"] == (d(2025, 3, 5), d(2025, 3, 5))
    assert got["05/03/2025"] == (d(2025, 3, 5), d(2025, 3, 5))
    assert got["5/3/2025"] == (d(2025, 3, 5), d(2025, 3, 5))
    assert got["05/03/95"] == (d(1995, 3, 5), d(1995, 3, 5))
    assert got["05/03/69"] == (d(2069, 3, 5), d(1969, 3, 5))
    assert got["29/02/00"] == (d(2000, 2, 29), d(2000, 2, 29))
    assert got["31/02/2025"] == (None, None)
    assert got[None] == (None, None)
    assert got["2025-03-05"] == (None, None)
    assert got[" 05/03/25"] == (None, None)


def test_dates_equal_their_parts(spark):
    days, months = ["0", "1", "01", "29", "31", "32", "001"], ["0", "2", "02", "12", "13"]
    years = ["00", "68", "69", "70", "99", "0000", "0001", "1900", "2024", "9999", "024", "12024", "-1", "+025", "", "٢٥"]
    texts = [f"{d}/{m}/{y}" for d in days for m in months for y in years] + ["1/2", "1/2/3/04", "1//24", "/", "", "1/2/24 "]

    def date(text: str, pivot: int) -> dt.date | None:
        found = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})", text)
        if not found:
            return None
        day, month, year = map(int, found.groups())
        year += 0 if len(found[3]) == 4 else 1900 if year >= pivot else 2000
        try:
            return dt.date(year, month, day)
        except ValueError:
            return None

    table = spark.createDataFrame([(t,) for t in texts], "t string")
    for parse, pivot in ((parse_date_strict, 70), (parse_date_lenient, 69)):
        assert [r[0] for r in table.select(parse("t")).collect()] == [date(t, pivot) for t in texts]


def test_seasons_and_labels(spark):
    rows = [(dt.date(2025, 7, 31),), (dt.date(2025, 8, 1),), (dt.date(1999, 8, 1),), (dt.date(2000, 1, 15),),
            (dt.date(2024, 12, 31),), (None,)]
    df = spark.createDataFrame(rows, "d date")
    got = df.select(season_code("d").alias("s"), week_label("d").alias("w"), month_label("d").alias("m")).collect()
    assert [r["s"] for r in got[:4]] == ["2425", "2526", "9900", "9900"]
    assert got[4]["w"] == "2024-12-30/2025-01-05" and got[4]["m"] == "2024-12"
    assert got[5]["w"] == "NaT" and got[5]["m"] == "NaT"
    prev = spark.createDataFrame([("2526",), ("0001",)], "s string").select(previous_season("s").alias("p"))
    assert [r["p"] for r in prev.collect()] == ["2425", "9900"]


def test_key_goals_and_rounding(spark):
    df = spark.createDataFrame([("01/01/25", "Ashbury Town", "Brakemor"), (None, "Ashbury Town", "Brakemor")],
                               "d string, h string, a string")
    keys = [r[0] for r in df.select(surrogate_key("d", "h", "a")).collect()]
    assert keys[0] == "6dd1aa26dd4bd56d69727b5a54e13fca"
    goals = spark.createDataFrame([("2",), ("2.0",), ("2.5",), ("3.5",), ("NA",), ("",), (None,), ("NaN",)], "g string")
    assert [r[0] for r in goals.select(to_goals("g")).collect()] == [2, 2, 2, 4, None, None, None, None]
    ratios = spark.range(1).select(
        rounded_ratio(F.lit(41), F.lit(40), 2).alias("a"),
        rounded_ratio(F.lit(23), F.lit(80), 1, 100).alias("b"),
        rounded_ratio(F.lit(7), F.lit(15), 1, 100).alias("c"),
        rounded_ratio(F.lit(1), F.lit(0), 1).alias("z"),
    ).first()
    assert (ratios["a"], ratios["b"], ratios["c"], ratios["z"]) == (1.03, 28.8, 46.7, None)
