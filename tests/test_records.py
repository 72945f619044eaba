"""League records against going through each team's matches by hand."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from tests.compare import normalise
from touchline.operators import records

MATCHES = "league string, match_date date, home_team string, away_team string, home_goals int, away_goals int, result string"
ON = {"winning_run": "W", "unbeaten_run": "WD", "winless_run": "DL"}


def by_hand(matches: list[tuple]) -> list[tuple]:
    feats = []
    for league, day, home, away, scored, conceded, result in matches:
        feats.append((league, "most_goals", scored + conceded, home, away, day, day))
        if result != "D":
            pair = (home, away) if result == "H" else (away, home)
            feats.append((league, "biggest_win", abs(scored - conceded), *pair, day, day))
    for league, team in {(m[0], t) for m in matches for t in m[2:4]}:
        own = sorted((m for m in matches if m[0] == league and team in m[2:4]), key=lambda m: m[1:4])
        letters = "".join("D" if m[6] == "D" else "W" if (m[6] == "H") == (m[2] == team) else "L" for m in own)
        for record, on in ON.items():
            start = None
            for n, letter in enumerate(letters + "."):
                if letter in on:
                    start = n if start is None else start
                elif start is not None:
                    feats.append((league, record, n - start, team, None, own[start][1], own[n - 1][1]))
                    start = None
    best = {}
    for feat in feats:
        best[feat[:2]] = max(best.get(feat[:2], 1), feat[2])
    return [feat for feat in feats if feat[2] == best[feat[:2]]]


def test_records_and_all_holders(spark):
    chance, rows = Random(8), set()
    for n in range(160):
        home, away = chance.sample(["a", "b", "c", "Ä", "b "], 2)
        scored, conceded = chance.randrange(4), chance.randrange(4)
        result = "D" if scored == conceded else "H" if scored > conceded else "A"
        day = date(2020, 1, 1) + timedelta(days=n // 3)
        if not any(r[:4] == ("LM"[n % 2], day, home, away) for r in rows):
            rows.add(("LM"[n % 2], day, home, away, scored, conceded, result))
    rows.add(("goalless", date(2020, 1, 1), "x", "y", 0, 0, "D"))
    rows = sorted(rows)
    unplayed = ("L", date(2020, 2, 1), "a", "b", None, None, None)
    found = records.record_book(spark.createDataFrame([*rows, unplayed], MATCHES)).collect()
    assert normalise(found) == normalise(by_hand(rows))
