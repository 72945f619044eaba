"""CSV folder trees: drifting headers, odd lines, and the round trip of received feeds."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import normalise
from touchline.plans import feeds
from touchline.plans.inputs import read_input
from touchline.sources.archive import read_archive
from touchline.sources.tables import read_table


def _write(folder: str, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as out:
        out.write(text)


def test_values_follow_header_names(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "20270101/2627/KEL1.csv", '﻿HomeTeam,AwayTeam,Avg>2.5\r\n"A, B",C,1.5\r\n\r\nD\r\n,,\r\n')
    _write(folder, "20270101/2627/RAL/group-1.csv", 'Extra,AwayTeam,HomeTeam\nx,"say ""hi""",NA\n E ,nan,null\n')
    _write(folder, "20270102/2526/KEL1.csv", "HomeTeam,AwayTeam\nA,B\nA,B,\n")
    leagues = spark.createDataFrame([("KEL1", "First")], "league_code string, league_name string")
    columns = ["hometeam", "awayteam", "avg_over_2_5", "season", "league", "league_code", "extracted_at"]
    rows, skipped = read_archive(spark, folder, leagues, columns, "now")
    first = (20270101, "2627/KEL1.csv")
    page = (20270101, "2627/RAL/group-1.csv")
    assert normalise(rows.collect()) == normalise(
        [
            (*first, "A, B", "C", "1.5", "2627", "First", "KEL1", "now"),
            (*first, "D", None, None, "2627", "First", "KEL1", "now"),
            (*first, None, None, None, "2627", "First", "KEL1", "now"),
            (*page, None, 'say "hi"', None, "2627", None, "RAL", "now"),
            (*page, None, "nan", None, "2627", None, "RAL", "now"),
        ]
    )
    assert [r["file"].endswith("20270102/2526/KEL1.csv") for r in skipped.collect()] == [True]


def test_archive_equals_received_feeds(spark, data_root):
    tables, wh = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loaded = feeds.load_csv_archive(spark, tables, warehouse=wh)
    skipped = read_table(spark, feeds._store(spark, tables, wh) + "/skipped_files")
    files = read_input(spark, tables, "feed_files").select("file_id", "path")
    left_out = skipped.select(
        F.regexp_extract("file", r"/(\d+)/2627/", 1).cast("long").alias("run_id"),
        F.regexp_extract("file", r"/\d+/(2627/.*)$", 1).alias("path"),
    )
    want = feeds.ingest_feeds(spark, tables).join(files, "file_id").join(left_out, ["run_id", "path"], "left_anti")
    columns = ["path", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTR", "season", "league", "league_code"]
    known = [F.when(~F.col(c).isin("NA", "N/A", "NaN", "null"), F.col(c)).alias(c) for c in columns]
    want = want.select("run_id", *known)
    assert normalise(loaded.select("run_id", *columns).collect()) == normalise(want.collect())
