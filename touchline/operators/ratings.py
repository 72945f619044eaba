"""Elo ratings: how strong each team is, with wins over strong sides counting for more.

A rating depends on all earlier matches of the opponents, so matches are gone through in
order of date. Teams that never meet, even through others, do not touch each other's
ratings: each linked group is a stretch of its own, and a league of many groups spreads
over many tasks. A task holds one number per team of a group, not its matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.forecast import linked_teams
from touchline.session import stored

START = 1500.0
_RATINGS = "league string, team string, match_date date, matches long, rating double"


def team_ratings(matches: DataFrame, k: float = 20.0) -> DataFrame:
    """(league, team, match_date, matches, rating) after each date on which a team has a decided match.

    Every team of a league starts at 1500 and keeps its rating from season to season. A
    day's matches all start from the ratings before that day, and their changes add up.
    """
    columns = ["league", "match_date", "home_team", "away_team", "result"]
    decided = stored(matches.where(F.col("result").isin("H", "D", "A")).select(columns), "decided-matches")
    groups = linked_teams(decided).withColumnRenamed("team", "home_team")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        won, group, today = {"H": 1.0, "D": 0.5, "A": 0.0}, None, None
        ratings, played, changes, found = {}, {}, {}, []

        def end_day() -> None:
            for team, change in changes.items():
                ratings[team] = rating = ratings.get(team, START) + change
                found.append((group[0], team, today, played[team], rating))
            changes.clear()

        for batch in batches:
            # by way of numpy, since to_pylist would take longer than the ratings
            columns = [c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns]
            for league, name, day, home, away, result in zip(*columns):
                if day != today or (league, name) != group:
                    end_day()
                    today = day
                    if (league, name) != group:
                        group, ratings, played = (league, name), {}, {}
                gap = ratings.get(away, START) - ratings.get(home, START)
                change = k * (won[result] - 1 / (1 + 10 ** (gap / 400)))
                changes[home] = changes.get(home, 0.0) + change
                changes[away] = changes.get(away, 0.0) - change
                played[home] = played.get(home, 0) + 1
                if away != home:
                    played[away] = played.get(away, 0) + 1
            if found:
                yield batch_of(found)
                found.clear()
        end_day()
        yield batch_of(found)

    types = [pa.string(), pa.string(), pa.date32(), pa.int64(), pa.float64()]
    names = ["league", "team", "match_date", "matches", "rating"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    order = ["league", "group", "match_date", "home_team", "away_team"]
    dealt = decided.join(groups, ["league", "home_team"]).repartition("league", "group").sortWithinPartitions(*order, "result")
    return dealt.select(*order, "result").mapInArrow(run, _RATINGS)
