"""Season forecasts: fixture groups, chances of places, and the error over finished seasons."""

from __future__ import annotations

import os
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.functions import season_start
from touchline.operators import cleaning, forecast
from touchline.plans.inputs import MatchData

MATCHES = """season string, league string, match_date date, home_team string, away_team string,
    home_goals int, away_goals int, result string"""


def test_groups_are_teams_linked_through_others(spark):
    names = [f"t{n:02}" for n in range(30)]
    chain = list(zip(names[::-1], names[-2::-1]))
    rows = [("L", a, b) for a, b in chain] + [("L", "x", "y"), ("M", "t00", "x"), ("M", "self", "self")]
    found = forecast.fixture_groups(spark.createDataFrame(rows, "league string, home_team string, away_team string"))
    want = [("L", n, 30) for n in names] + [("L", "x", 2), ("L", "y", 2), ("M", "self", 1), ("M", "t00", 2), ("M", "x", 2)]
    assert sorted(map(tuple, found.collect())) == want


def test_chances_equal_drawn_tables(spark):
    expected, spread = np.linspace(30, 60, 12), np.linspace(6, 3, 12)
    rows = [("L", f"t{n}", float(e), float(s)) for n, (e, s) in enumerate(zip(expected, spread))]
    rows += [("tiny", "a", 10.0, 1.0), ("tiny", "b", 10.0, 1.0)]
    teams = spark.createDataFrame(rows, "league string, team string, expected_points double, spread double")
    found = forecast.place_chances(teams, {"title": 1, "four": 4, "last": -3}).collect()
    chances = {(r.league, r.team): (r.title, r.four, r.last) for r in found}

    chance = np.random.default_rng(5)
    points = np.round(chance.normal(expected, spread, size=(200_000, 12))) + chance.uniform(0, 0.5, (200_000, 12))
    place = (-points).argsort(1).argsort(1)
    for n in range(12):
        drawn = [100 * (place[:, n] < k).mean() for k in (1, 4)] + [100 * (place[:, n] >= 9).mean()]
        assert chances["L", f"t{n}"] == pytest.approx(drawn, abs=1)
    totals = [sum(c) for c in zip(*(c for (league, _), c in chances.items() if league == "L"))]
    assert totals == pytest.approx([100, 400, 300])
    assert chances["tiny", "a"] == pytest.approx((50, 100, 100))


def played(day: date, home: str, away: str, score: tuple[int, int] | None) -> tuple:
    result = None if score is None else "HDA"[(score[0] <= score[1]) + (score[0] < score[1])]
    return ("2627", "L", day, home, away, *(score or (None, None)), result)


def test_only_matches_up_to_the_cutoff_count(spark):
    early, late = date(2026, 9, 1), date(2027, 2, 1)
    rows = [
        played(early, "a", "b", (2, 0)),
        played(early, "c", "a", (1, 1)),
        played(early, "b", "c", None),
        played(early, "y", "z", (0, 1)),
    ]
    later = [played(late, "b", "a", (9, 0)), played(late, "a", "new", (0, 3))]
    results = []
    for some in (rows, rows + later):
        found = forecast.season_forecast(spark.createDataFrame(some, MATCHES), "2627", date(2027, 1, 5)).collect()
        results.append(sorted(map(tuple, found)))
    assert results[0] == results[1]
    assert [r[1:4] for r in results[0]] == [("a", 4, 2), ("b", 0, 3), ("c", 1, 3), ("y", 0, 1), ("z", 3, 1)]
    assert all(points <= expected <= points + 3 * left for _, _, points, left, expected, *_ in results[0])


def test_error_is_lower_than_extrapolation(spark, data_root):
    staged = MatchData.load(spark, os.path.join(data_root, "sf0.001")).staged
    matches = cleaning.clean_matches(staged)[0].checkpoint()
    errors = np.zeros(2)
    starts = matches.where("season != '2627'").select(season_start("season"), "season").distinct()
    finished = sorted(map(tuple, starts.collect()))
    for start, season in (finished[0], finished[len(finished) // 2], finished[-1]):
        cutoff = date(start + 1, 1, 5)
        results = forecast.team_results(matches.where(F.col("season") == season))
        early = F.col("match_date") <= F.lit(cutoff)
        final = results.groupBy("league", "team").agg(
            F.sum("points").alias("final"), F.avg(F.when(early, F.col("points"))).alias("rate")
        )
        found = forecast.season_forecast(matches, season, cutoff).join(final, ["league", "team"])
        plain = F.col("points") + F.coalesce("rate", F.lit(0)) * F.col("remaining")
        errors += found.agg(
            F.sum(F.abs(F.col("expected_points") - F.col("final"))), F.sum(F.abs(plain - F.col("final")))
        ).first()
    assert 0 < errors[0] < errors[1]
