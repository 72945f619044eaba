"""Jobs over the raw match table: staging, marts, zones and bands."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import marts, reports
from touchline.plans.inputs import MatchData


def stage_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged matches: keyed, renamed and typed, one per raw row."""
    return MatchData.load(spark, tables_dir).staged


def team_match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two scored team rows per staged match."""
    return MatchData.load(spark, tables_dir).team_rows


def match_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with lenient dates, week and month labels and total goals."""
    return MatchData.load(spark, tables_dir).features


def league_standings(
    spark: SparkSession, tables_dir: str, as_of: datetime | None = marts.DEFAULT_AS_OF
) -> DataFrame:
    """League table of every season and league."""
    return MatchData.load(spark, tables_dir, as_of).standings


def team_form(spark: SparkSession, tables_dir: str, as_of: datetime | None = marts.DEFAULT_AS_OF) -> DataFrame:
    """Last five results of every team with a full window, ranked."""
    return MatchData.load(spark, tables_dir, as_of).form


def top_scorers(spark: SparkSession, tables_dir: str, as_of: datetime | None = marts.DEFAULT_AS_OF) -> DataFrame:
    """Scoring table of every season and league with league and efficiency ranks."""
    return MatchData.load(spark, tables_dir, as_of).scorers


def standings_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-four, relegation or neither for every standings row."""
    return reports.standings_zones(MatchData.load(spark, tables_dir).standings)


def points_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points bands against exact league quartiles."""
    return reports.points_bands(MatchData.load(spark, tables_dir).team_totals)


def approx_points_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points bands against sketched league quartiles."""
    return reports.approx_points_bands(MatchData.load(spark, tables_dir).team_totals)
