"""Rows of large tables are moved once, and not sorted before."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from touchline.operators import cleaning, forecast, marts, quality, records, staging

RAW = "date string, hometeam string, awayteam string, fthg string, ftag string, ftr string, league string, season string"


@pytest.fixture
def team_rows(spark):
    days = [(f"{day:02d}/09/2026", f"t{day % 3}", f"t{day % 3 + 1}", "1", "0", "H", "L", "2627") for day in range(1, 25)]
    return staging.team_match_rows(staging.stage_matches(spark.createDataFrame(days + days[:2], RAW)))


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_newest_matches_are_sorted_after_the_shuffle(team_rows, capsys):
    text = plan(marts.last_n_matches(team_rows), capsys)
    assert text.count("Exchange") == 1 and "Sort" not in text.split("Exchange")[1]


def test_days_are_grouped_after_the_shuffle(team_rows, capsys):
    text = plan(quality.same_day_conflicts(team_rows), capsys)
    assert text.count("Exchange") == 1 and "Aggregate" not in text.split("Exchange")[1]


def test_rows_are_judged_without_parsing_dates_again(spark, capsys):
    raw = spark.createDataFrame([("01/09/2026", "a", "b", "1", "0", "H", "L", "2627")], RAW)
    matches, quarantined = cleaning.clean_matches(staging.stage_matches(raw))
    assert matches.count() == 1 and quarantined.count() == 0
    filters = [line for line in plan(quarantined, capsys).splitlines() if "Filter" in line]
    assert filters and not any("RLIKE" in line for line in filters)
    assert "Exchange" not in plan(matches, capsys)


def decided(spark):
    columns = "season string, league string, match_date date, home_team string, away_team string, home_goals int, away_goals int, result string"
    return spark.createDataFrame([("2627", "L", date(2026, 9, 1), "a", "b", 2, 0, "H")], columns)


def test_runs_are_worked_out_once(spark, capsys):
    book = records.record_book(decided(spark))
    assert "Window" not in plan(book, capsys)
    assert {(r.record, r.team) for r in book.collect()} == {
        ("biggest_win", "a"), ("most_goals", "a"), ("winning_run", "a"), ("unbeaten_run", "a"), ("winless_run", "b")
    }


def test_team_totals_are_worked_out_once(spark, capsys):
    progress = forecast.season_so_far(forecast.team_results(decided(spark)), date(2027, 1, 5), "2627")
    assert "Aggregate" not in plan(progress, capsys)
    assert {(r.team, r.points) for r in progress.collect()} == {("a", 3), ("b", 0)}


def test_form_moves_short_rows(team_rows, capsys, monkeypatch):
    found = []
    last_n_matches = marts.last_n_matches
    monkeypatch.setattr(marts, "last_n_matches", lambda tm, *more: found.append(tm) or last_n_matches(tm, *more))
    assert marts.team_form(team_rows).count() == 4
    types = dict(found[0].dtypes)
    assert types["match_id"] == "binary" and not {"letter", "points", "opponent"} & set(types)


def test_repeated_matches_are_merged_without_sorting(spark, capsys, monkeypatch):
    raw = [("01/09/2026", "a", "b", home, away, result, "L", "2627") for home, away, result in [("1", "0", "H"), ("1", "0", "H")]]
    raw += [("02/09/2026", "a", "b", None, None, None, "L", "2627"), ("03/09/2026", "a", "b", "1", "1", "D", "L", "2627")]
    raw += [("03/09/2026", "a", "b", "1", None, None, "L", "2627")]
    plans, stored = {}, cleaning.stored
    monkeypatch.setattr(cleaning, "stored", lambda df, name: plans.update({name: plan(df, capsys)}) or stored(df, name))
    matches, quarantined = cleaning.clean_matches(staging.stage_matches(spark.createDataFrame(raw, RAW)))
    assert "HashAggregate" in plans["matches"] and "Sort" not in plans["matches"]
    found = {(r.match_date.day, r.home_goals, r.away_goals, r.result, r.copies) for r in matches.collect()}
    assert found == {(1, 1, 0, "H", 2), (2, None, None, None, 1)}
    assert [r.reasons for r in quarantined.collect()] == [["contradictory"]] * 2


def test_old_matches_are_left_out_before_the_shuffle(spark, capsys, monkeypatch):
    monkeypatch.setattr(marts, "STRETCH", 15)
    days = [date(2026, 9, day) for day in (4, 1, 9, 6, 9, 2)]
    teams = [("2627", "L", "a"), ("2627", "L", None), (None, "L", "a"), ("2627", "M", "a")]
    rows = [(*team, day, f"{n}") for n, day in enumerate(days) for team in teams]
    rows += [("2627", "L", "b", day, "undated") for day in (None, days[0], days[1])]
    tm = spark.createDataFrame(rows, "season string, league string, team string, match_date date, match_id string")
    tm = tm.coalesce(1).withColumns({"venue": F.lit("home"), "result": F.lit("H"), "goals_for": F.lit(1), "goals_against": F.lit(0)})

    few = marts.without_old_matches(tm, 1, ["season", "league", "team"])
    # the newest of each stretch, and all of the same day
    assert few.count() < len(rows) and few.where("match_date = '2026-09-09'").count() == 2 * len(teams)
    newest = marts.last_n_matches(tm, 2)
    found = {(r.season, r.league, r.team, r.rn, r.match_date) for r in newest.collect()}
    expected = {(*team, rn, days[2]) for team in teams for rn in (1, 2)}
    assert found == expected | {("2627", "L", "b", 1, None), ("2627", "L", "b", 2, days[0])}
    assert "MapInArrow" in plan(newest, capsys).split("Exchange")[1]
