"""History and summary jobs across seasons."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import approx, cleaning, forecast, history, odds, ratings, records, reports
from touchline.plans.inputs import MatchData
from touchline.session import ensure_checkpoint_dir


def league_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches, teams, goals, outcome shares and dates of every league season."""
    return history.league_season_summary(MatchData.load(spark, tables_dir).staged)


def home_advantage_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home, draw and away shares and home share of goals per season."""
    return history.home_advantage_by_season(MatchData.load(spark, tables_dir).staged)


def head_to_head_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record of every pair of teams that met in a league."""
    return history.head_to_head_records(MatchData.load(spark, tables_dir).staged)


def all_time_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, titles and all-time rank per league and team."""
    return history.all_time_table(MatchData.load(spark, tables_dir).standings)


def season_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner, runner-up and margin of every league season."""
    return history.season_champions(MatchData.load(spark, tables_dir).standings)


def rank_change_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position against the previous season's position."""
    return history.rank_change_by_season(MatchData.load(spark, tables_dir).standings)


def zone_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone finishes per team over completed seasons."""
    return history.zone_history(reports.standings_zones(MatchData.load(spark, tables_dir).standings))


def team_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, zone, band, form and scoring ranks per team and season."""
    data = MatchData.load(spark, tables_dir)
    st = data.standings
    return history.team_profile(st, data.form, data.scorers, reports.standings_zones(st), reports.points_bands(st))


def standings_by_matchday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after each match day for every team that played that day."""
    return history.standings_by_matchday(MatchData.load(spark, tables_dir).team_rows)


def form_before_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form going into every match: the team's previous five results in the season."""
    return history.form_before_match(MatchData.load(spark, tables_dir).team_rows)


def approx_distinct_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched number of distinct teams per league season."""
    return approx.approx_distinct_teams(MatchData.load(spark, tables_dir).raw)


def approx_goal_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched median and 90th percentile of match goals per league."""
    return approx.approx_goal_quantiles(MatchData.load(spark, tables_dir).features)


def odds_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chances implied by bookmakers' odds against actual ones, and what betting paid."""
    return odds.odds_comparison(MatchData.load(spark, tables_dir).raw)


def luck_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points won against the points that the odds led one to expect, per team and season."""
    return odds.luck_table(MatchData.load(spark, tables_dir).raw)


def season_forecast(
    spark: SparkSession, tables_dir: str, season: str = reports.CURRENT_SEASON, cutoff: date = date(2027, 1, 5)
) -> DataFrame:
    """Expected final points, and chances of the title, the top four and relegation, as known on the cutoff day."""
    ensure_checkpoint_dir(spark)
    matches, _ = cleaning.clean_matches(MatchData.load(spark, tables_dir).staged)
    return forecast.season_forecast(matches, season, cutoff)


def record_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each league's biggest wins, most goals in a match and longest runs, with their holders."""
    return records.record_book(cleaning.clean_matches(MatchData.load(spark, tables_dir).staged)[0])


def team_ratings(spark: SparkSession, tables_dir: str, k: float = 20.0) -> DataFrame:
    """Elo rating of every team after each match day over its whole history; `k` is what a match can change."""
    ensure_checkpoint_dir(spark)
    return ratings.team_ratings(cleaning.clean_matches(MatchData.load(spark, tables_dir).staged)[0], k)
