"""Elo ratings against going through all matches of a league by hand."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import pytest

from touchline.operators import ratings

MATCHES = "league string, match_date date, home_team string, away_team string, result string"


def by_hand(matches: list[tuple], k: float) -> dict[tuple, tuple]:
    found, now, played = {}, {}, {}
    for day in sorted({m[1] for m in matches}):
        before = dict(now)
        for league, _, home, away, result in [m for m in matches if m[1] == day]:
            h, a = (before.get((league, team), 1500) for team in (home, away))
            change = k * ("ADH".index(result) / 2 - 1 / (1 + 10 ** ((a - h) / 400)))
            for team, by in ((home, change), (away, -change)):
                key = league, team
                now[key], played[key] = now.get(key, 1500) + by, played.get(key, 0) + 1
                found[*key, day] = played[key], now[key]
    return found


def test_ratings_equal_going_through_all_matches(spark):
    chance, rows = Random(9), []
    for n in range(200):
        # two groups of teams that never meet, and the same names in another league
        home, away = chance.sample(["a", "b", "c", "d"] if n % 3 else ["x", "y", "z"], 2)
        rows.append(("LM"[n % 2], date(2020, 1, 1) + timedelta(days=n // 7), home, away, chance.choice("HDA")))
    unplayed = ("L", date(2021, 1, 1), "a", "b", None)
    found = ratings.team_ratings(spark.createDataFrame([*rows, unplayed], MATCHES), 30.0).collect()
    want = by_hand(rows, 30.0)
    assert len(found) == len(want)
    for row in found:
        assert (row.matches, row.rating) == pytest.approx(want[row.league, row.team, row.match_date])
    latest = {(r.league, r.team): r.rating for r in sorted(found, key=lambda r: r.match_date)}
    for league in "LM":
        own = [rating for (of, _), rating in latest.items() if of == league]
        assert sum(own) / len(own) == pytest.approx(1500)
