"""Marts exported as CSV stand in the dashboard's order and keep every value."""

from __future__ import annotations

import csv
import glob
import tempfile

from touchline.operators.reports import CURRENT_SEASON
from touchline.plans import feeds, refresh
from touchline.plans.inputs import StoredMarts
from touchline.sources.tables import current_version

RAW = """date string, hometeam string, awayteam string, fthg string, ftag string, ftr string, league string,
    league_code string, season string, extracted_at string"""


def test_files_hold_all_rows_in_order(spark):
    tables, wh = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    names = ["Plain", ' "Quoted", with comma ', "Ünder ", "plain"]
    rows = []
    for league in ("b", "B", "Ä"):
        for season in (CURRENT_SEASON, "0001", "9900"):
            for n, home in enumerate(names * 2):
                away = names[(n + 1 + n // 4) % 4]
                rows.append((f"{n + 1:02}/11/2000", home, away, "1", str(n % 3), "HDA"[n % 3], league, "X", season, "now"))
    spark.createDataFrame(rows, RAW).write.parquet(tables + "/match_rows.parquet")
    places = refresh.export_marts(spark, tables, warehouse=wh).collect()

    root = feeds._store(spark, tables, wh)
    marts = StoredMarts(spark, root)
    for (name, rank), mart in zip(refresh.RANKS.items(), (marts.standings, marts.form, marts.scorers)):
        found = []
        for path in sorted(glob.glob(current_version(spark, f"{root}/exports/{name}") + "/part-*.csv")):
            with open(path, encoding="utf-8", newline="") as lines:
                found += csv.DictReader(lines)
        assert len(found) == mart.count() > 0 or name == "fct_team_form"
        assert all(list(row) == mart.columns for row in found)
        exported = [(n, r["season"], r["league"], r["team"], int(r[rank])) for n, r in enumerate(found, 1)]
        time = {"9900": 1999, "0001": 2000, CURRENT_SEASON: 2026}
        assert exported == sorted(exported, key=lambda r: (r[2], time[r[1]], r[4]))
        assert sorted(tuple(r)[1:] for r in places if r.mart == name) == exported
        assert {r.team for r in mart.select("team").collect()} == {r[3] for r in exported}

    again = refresh.export_marts(spark, "/no/raw/rows", store=root, warehouse=wh)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, places))
