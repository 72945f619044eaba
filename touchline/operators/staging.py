"""Staged matches, team-match rows and dashboard match features.

Staging keys, renames and types the raw text table; it never filters or
deduplicates. Each match then becomes two team rows (home and away) in one pass
over the data with `inline`, and outcomes come from the result code, never from
the score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import (
    month_label,
    parse_date_lenient,
    parse_date_strict,
    surrogate_key,
    to_goals,
    week_label,
)

STAGED_COLUMNS = [
    "match_id",
    "league",
    "league_code",
    "season",
    "match_date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "result",
    "extracted_at",
]

TEAM_ROW_COLUMNS = [
    "match_id",
    "season",
    "league",
    "match_date",
    "team",
    "opponent",
    "venue",
    "goals_for",
    "goals_against",
    "result",
    "points",
    "win",
    "draw",
    "loss",
    "letter",
    "goal_diff",
]

FEATURE_COLUMNS = [
    "league",
    "league_code",
    "season",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "result",
    "match_date",
    "month",
    "week",
    "total_goals",
]


def _text(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def stage_matches(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per raw row: key, league, season, strict date, teams, goals, result.

    `carry` names raw columns to pass through unchanged after the staged ones.
    """
    return raw.select(
        surrogate_key("date", "hometeam", "awayteam").alias("match_id"),
        _text(raw, "league").alias("league"),
        _text(raw, "league_code").alias("league_code"),
        _text(raw, "season").alias("season"),
        parse_date_strict("date").alias("match_date"),
        F.col("hometeam").alias("home_team"),
        F.col("awayteam").alias("away_team"),
        to_goals("fthg").alias("home_goals"),
        to_goals("ftag").alias("away_goals"),
        F.col("ftr").alias("result"),
        _text(raw, "extracted_at").alias("extracted_at"),
        *[F.col(c) for c in carry],
    )


def match_features(raw: DataFrame) -> DataFrame:
    """Raw rows with a leniently parsed date, week and month labels and total goals."""
    typed = raw.select(
        _text(raw, "league").alias("league"),
        _text(raw, "league_code").alias("league_code"),
        _text(raw, "season").alias("season"),
        F.col("hometeam").alias("home_team"),
        F.col("awayteam").alias("away_team"),
        to_goals("fthg").alias("home_goals"),
        to_goals("ftag").alias("away_goals"),
        F.col("ftr").alias("result"),
        parse_date_lenient("date").alias("match_date"),
    )
    # a step of its own, so that dates are not parsed again for every label
    labels = {"month": month_label("match_date"), "week": week_label("match_date")}
    return typed.withColumns(labels | {"total_goals": F.col("home_goals") + F.col("away_goals")})


def goals_by_day(raw: DataFrame) -> DataFrame:
    """(league, match_date, goals, matches): goals of each league's matches with a full score, by the day's text.

    Texts are parsed once per league, not once per match; a day that is written in several ways has several rows.
    """
    goals = to_goals("fthg") + to_goals("ftag")
    days = raw.groupBy("league", "date").agg(F.sum(goals).alias("goals"), F.count(goals).alias("matches"))
    return days.select("league", parse_date_lenient("date").alias("match_date"), "goals", "matches")


def team_sides(
    df: DataFrame,
    keep: list[str],
    home_team: str = "home_team",
    away_team: str = "away_team",
    home_goals: str = "home_goals",
    away_goals: str = "away_goals",
) -> DataFrame:
    """Two rows per match, home then away: team, opponent, venue, goals for and against."""

    def side(venue: str, team: str, opponent: str, scored: str, conceded: str) -> Column:
        return F.struct(
            F.col(team).alias("team"),
            F.col(opponent).alias("opponent"),
            F.lit(venue).alias("venue"),
            F.col(scored).alias("goals_for"),
            F.col(conceded).alias("goals_against"),
        )

    both = F.array(
        side("home", home_team, away_team, home_goals, away_goals),
        side("away", away_team, home_team, away_goals, home_goals),
    )
    return df.select(*keep, F.inline(both))


def score_outcomes(sides: DataFrame, result: str = "result") -> DataFrame:
    """Points, win/draw/loss flags, form letter and goal difference from the result code."""
    home = F.col("venue") == "home"
    code = F.col(result)
    won = F.coalesce((home & (code == "H")) | (~home & (code == "A")), F.lit(False))
    drew = F.coalesce(code == "D", F.lit(False))
    lost = F.coalesce((home & (code == "A")) | (~home & (code == "H")), F.lit(False))
    return sides.withColumns(
        {
            "points": F.when(won, 3).when(drew, 1).otherwise(0),
            "win": F.when(won, 1).otherwise(0),
            "draw": F.when(drew, 1).otherwise(0),
            "loss": F.when(lost, 1).otherwise(0),
            "letter": F.when(won, "W").when(drew, "D").otherwise("L"),
            "goal_diff": F.col("goals_for") - F.col("goals_against"),
        }
    )


def team_match_rows(staged: DataFrame) -> DataFrame:
    """Home and away team rows of every staged match, scored."""
    sides = team_sides(staged, ["match_id", "season", "league", "match_date", "result"])
    return score_outcomes(sides).select(*TEAM_ROW_COLUMNS)
