"""Dashboard panels as jobs, with the dashboard's default selections.

Panels over marts build them from raw rows, or read the published ones in the folder `store`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import reports
from touchline.plans.inputs import MatchData, season_marts

SEASON = reports.CURRENT_SEASON


def standings_table(
    spark: SparkSession, tables_dir: str, season: str = SEASON, leagues: Sequence[str] = (), store: str | None = None
) -> DataFrame:
    """League table of a season for the selected leagues, short column names."""
    return reports.standings_table(season_marts(spark, tables_dir, season, store).standings, season, leagues)


def attack_defence(
    spark: SparkSession, tables_dir: str, season: str = SEASON, leagues: Sequence[str] = (), store: str | None = None
) -> DataFrame:
    """Goals for, goals against and points per team of the selected leagues."""
    return reports.attack_defence(season_marts(spark, tables_dir, season, store).team_totals, season, leagues)


def overview_kpis(spark: SparkSession, tables_dir: str, leagues: Sequence[str] = ()) -> DataFrame:
    """Headline figures for the selected leagues."""
    return reports.overview_kpis(MatchData.load(spark, tables_dir).features, leagues)


def mart_kpis(
    spark: SparkSession, tables_dir: str, season: str = SEASON, leagues: Sequence[str] = (), store: str | None = None
) -> DataFrame:
    """Headline figures from the marts alone."""
    data = season_marts(spark, tables_dir, season, store)
    goals = data.team_totals.withColumnRenamed("goals_for", "total_goals")
    return reports.mart_kpis(data.team_totals, goals, season, leagues)


def weekly_goal_trend(spark: SparkSession, tables_dir: str, leagues: Sequence[str] = ()) -> DataFrame:
    """Goals per match by calendar week."""
    return reports.goals_trend(MatchData.load(spark, tables_dir).goals_by_day, "week", leagues)


def monthly_goal_trend(spark: SparkSession, tables_dir: str, leagues: Sequence[str] = ()) -> DataFrame:
    """Goals per match by calendar month."""
    return reports.goals_trend(MatchData.load(spark, tables_dir).goals_by_day, "month", leagues)


def goal_trend_by_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and monthly goal trend of every league over the whole history."""
    return reports.goal_trend_by_league(MatchData.load(spark, tables_dir).goals_by_day)


def home_away_averages(spark: SparkSession, tables_dir: str, leagues: Sequence[str] = ()) -> DataFrame:
    """Mean home and away goals per selected league."""
    return reports.home_away_averages(MatchData.load(spark, tables_dir).features, leagues)


def venue_goal_split(
    spark: SparkSession, tables_dir: str, season: str = SEASON, leagues: Sequence[str] = (), store: str | None = None
) -> DataFrame:
    """Home against away goals of each league's fifteen highest-scoring teams."""
    return reports.venue_goal_split(season_marts(spark, tables_dir, season, store).scorers, season, leagues)


def team_stats(spark: SparkSession, tables_dir: str, leagues: Sequence[str] = ()) -> DataFrame:
    """Per-team totals over the selected leagues."""
    return reports.team_stats(MatchData.load(spark, tables_dir).features, leagues)


def compare_teams(
    spark: SparkSession,
    tables_dir: str,
    team_a: str | None = None,
    team_b: str | None = None,
    leagues: Sequence[str] = (),
) -> DataFrame:
    """Compare two teams; by default the first two names of the team pick-list."""
    data = MatchData.load(spark, tables_dir)
    if team_a is None or team_b is None:
        picks = reports.default_selection(data.raw).where(F.col("kind") == "team")
        defaults = picks.select(F.when(F.col("position") == 1, "A").otherwise("B").alias("side"), F.col("value").alias("team"))
        given = [("A", team_a), ("B", team_b)]
        fixed = spark.createDataFrame([(s, t) for s, t in given if t is not None], "side string, team string")
        choices = defaults.join(fixed.select("side"), "side", "left_anti").unionByName(fixed)
    else:
        choices = spark.createDataFrame([("A", team_a), ("B", team_b)], "side string, team string")
    return reports.compare_teams(data.features, choices, leagues)


def available_leagues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leagues offered for selection, alphabetically, without the Championship."""
    return reports.available_leagues(MatchData.load(spark, tables_dir).raw)


def list_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every home or away team name, alphabetically."""
    return reports.list_teams(MatchData.load(spark, tables_dir).raw)


def default_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First three offered leagues and first two teams."""
    return reports.default_selection(MatchData.load(spark, tables_dir).raw)


def standings_preview(
    spark: SparkSession, tables_dir: str, season: str = SEASON, leagues: Sequence[str] = (), store: str | None = None
) -> DataFrame:
    """Top five of each of the first three selected leagues."""
    return reports.standings_preview(season_marts(spark, tables_dir, season, store).standings, season, leagues)


def top_scoring_teams(
    spark: SparkSession, tables_dir: str, season: str = SEASON, leagues: Sequence[str] = (), store: str | None = None
) -> DataFrame:
    """Fifteen highest-scoring teams of each selected league."""
    return reports.top_scoring_teams(season_marts(spark, tables_dir, season, store).scorers, season, leagues)


def recent_matches(spark: SparkSession, tables_dir: str, leagues: Sequence[str] = ()) -> DataFrame:
    """The hundred latest matches of the selected leagues."""
    return reports.recent_matches(MatchData.load(spark, tables_dir).features, leagues)
