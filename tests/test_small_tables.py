"""Reports, audits and request answers on a few invented matches with hand-worked results."""

from __future__ import annotations

import json
import tempfile
from datetime import date

import pytest

from tests.compare import normalise
from touchline.operators import quality
from touchline.plans import audits, dashboard, feeds, refresh

MATCHES = [  # date, home, away, home goals, away goals, result, league
    ("05/08/2026", "A", "B", "2", "1", "H", "North"),
    ("12/08/2026", "B", "A", "0", "0", "D", "North"),
    ("19/08/26", "C", "A", "1", "3", "A", "North"),
    ("06/08/2026", "X", "Y", "4", "0", "H", "South"),
    (None, "Y", "X", "NA", None, None, "South"),
    ("07/08/2026", " c", "D", "1", "1", "D", "Championship"),
    ("08/08/2026", "D", "C", "2", "0", "H", "Championship"),
]
REQUESTS = [  # id, leagues, team a, team b, grain
    (1, [], "A", "X", "Weekly"),
    (2, ["North", "North"], "A", "B", "Monthly"),
    (3, ["Nowhere"], "A", "B", "Weekly"),
    (4, ["North"], "A", None, "Weekly"),
]


@pytest.fixture(scope="module")
def tables(spark) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    columns = "date string, hometeam string, awayteam string, fthg string, ftag string, ftr string, league string"
    raw = spark.createDataFrame(MATCHES, columns).selectExpr(
        "*", "league league_code", "'2627' season", "'2027-01-01' extracted_at"
    )
    raw.write.parquet(f"{folder}/match_rows.parquet")
    spark.createDataFrame(
        REQUESTS, "request_id long, leagues array<string>, team_a string, team_b string, trend_grain string"
    ).write.parquet(f"{folder}/view_requests.parquet")
    return folder


def _rows(df, *columns):
    return normalise(df.select(*columns).collect())


def test_preview_follows_the_selection(spark, tables):
    got = dashboard.standings_preview(spark, tables, leagues=["South", "North", "South"])
    assert _rows(got, "league", "list_position", "rank", "team", "points", "goals_for") == normalise(
        [("South", 1, 1, "X", 3, 4), ("South", 1, 2, "Y", 0, 0),
         ("North", 2, 1, "A", 7, 5), ("North", 2, 2, "B", 1, 1), ("North", 2, 3, "C", 0, 1)]
    )
    assert dashboard.standings_preview(spark, tables).count() == 0


def test_recent_matches_are_newest_first(spark, tables):
    got = dashboard.recent_matches(spark, tables).orderBy("position").collect()
    assert [r["home_team"] for r in got] == ["C", "B", "D", " c", "X", "A", "Y"]
    assert got[0]["match_date"] == date(2026, 8, 19) and got[0]["total_goals"] == 4


def test_audits(spark, tables):
    unplayed = audits.unplayed_matches(spark, tables)
    assert _rows(unplayed, "home_team", "fthg", "ftag") == [("Y", "NA", None)]
    variants = audits.team_name_variants(spark, tables)
    assert _rows(variants, "league", "normal_name", "variants", "rows") == [("Championship", "c", (" c", "C"), 2)]
    profile = {r["column_name"]: r for r in audits.raw_column_profile(spark, tables).collect()}
    assert tuple(profile["ftag"])[2:] == (7, 1, 0, 3, 1) and profile["date"]["max_length"] == 10
    dates = spark.createDataFrame([("05/08/69",), ("31/02/2026",), ("1/9/2026",), ("1/9/2026",)], "date string")
    assert _rows(quality.date_parse_audit(dates), "*") == normalise(
        [("05/08/69", date(2069, 8, 5), date(1969, 8, 5), 1), ("31/02/2026", None, None, 1)]
    )


def test_every_declared_test_can_fail(spark):
    ids = spark.createDataFrame([(None,), ("x",), ("x",), ("y",)], "match_id string")
    places = spark.createDataFrame(
        [(None,) * 6, ("s", "l", "a", 51, 3, 1), ("s", "l", "b", 50, 3, 1), ("s", "l", "c", 0, 3, 2)],
        "season string, league string, team string, matches_played long, points long, rank long",
    )
    form = spark.createDataFrame(
        [(None,) * 3, ("a", "WWWWW", 16), ("b", "WWWWW", 15)], "team string, form_last_5 string, points_last_5 long"
    )
    scorers = spark.createDataFrame(
        [(None,) * 5, ("l", "a", -1, 0.0, 1), ("l", "b", 0, 0.0, 2)],
        "league string, team string, total_goals long, goals_per_match double, league_rank long",
    )
    report = quality.quality_report(
        {"stg_matches": ids, "fct_league_standings": places, "fct_team_form": form, "fct_top_scorers": scorers}
    ).collect()
    assert len(report) == 19
    assert {(r["failures"], r["passed"]) for r in report} == {(1, False)}


def test_profile_lists_the_columns_of_an_empty_table(spark):
    profile = quality.raw_column_profile(spark.createDataFrame([], "b string, `a.x` string")).collect()
    assert sorted(map(tuple, profile)) == [(1, "b", 0, 0, 0, 0, None), (2, "a.x", 0, 0, 0, 0, None)]


def test_mart_report_passes_on_sound_rows(spark, tables):
    assert {r["failures"] for r in audits.mart_quality_report(spark, tables).collect()} == {0}


def test_pages_and_reports_read_stored_marts(spark, tables):
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = dict(refresh.rebuild_marts(spark, tables, warehouse=wh).collect())
    assert counts == {"stg_matches": 7, "fct_league_standings": 8, "fct_team_form": 0, "fct_top_scorers": 8}
    store = feeds._store(spark, tables, wh)
    pages = {r["league"]: r for r in refresh.league_pages(spark, "/no/raw/rows", store).collect()}
    north = pages["North"]
    assert (north["matches"], north["goals"], north["goals_per_match"], north["form"]) == (3, 7, 7 / 3, [])
    assert [(p["rank"], p["team"], p["points"], p["zone"]) for p in north["standings"]] == [
        (1, "A", 7, "champions_league"), (2, "B", 1, "champions_league"), (3, "C", 0, "champions_league")
    ]
    assert [s["team"] for s in north["top_scorers"]] == ["A", "C", "B"]
    assert len(pages) == 3
    stored = dashboard.standings_table(spark, "/no/raw/rows", store=store)
    assert _rows(stored, "*") == _rows(dashboard.standings_table(spark, tables), "*")
