"""Data-quality jobs over the raw table and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import quality
from touchline.plans.inputs import MatchData


def date_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date texts read differently (or not at all) by the strict and lenient rules."""
    return quality.date_parse_audit(MatchData.load(spark, tables_dir).raw)


def season_mismatch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged matches dated outside their feed's season."""
    return quality.season_mismatch_rows(MatchData.load(spark, tables_dir).staged)


def duplicate_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match keys on more than one staged row."""
    return quality.duplicate_match_ids(MatchData.load(spark, tables_dir).staged)


def result_score_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result codes that contradict or lack a score."""
    return quality.result_score_conflicts(MatchData.load(spark, tables_dir).staged)


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and longest value of every raw column."""
    return quality.raw_column_profile(MatchData.load(spark, tables_dir).raw)


def team_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team names that differ only by surrounding space or case."""
    return quality.team_name_variants(MatchData.load(spark, tables_dir).raw)


def same_day_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams with two distinct matches on one day."""
    return quality.same_day_conflicts(MatchData.load(spark, tables_dir).team_rows)


def unplayed_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches listed without a full score."""
    return quality.unplayed_matches(MatchData.load(spark, tables_dir).raw)


def mart_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing-row counts of the nineteen declared tests."""
    data = MatchData.load(spark, tables_dir)
    return quality.quality_report(
        {
            "stg_matches": data.staged,
            "fct_league_standings": data.standings,
            "fct_team_form": data.form,
            "fct_top_scorers": data.scorers,
        }
    )
