"""Input tables and the derived frames most jobs share."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import marts, staging
from touchline.sources.tables import read_together


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class MatchData:
    """Lazily derived frames over one raw match table (all seasons)."""

    def __init__(self, raw: DataFrame, as_of: datetime | None = marts.DEFAULT_AS_OF):
        self.raw = raw
        self.as_of = as_of

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str, as_of: datetime | None = marts.DEFAULT_AS_OF) -> "MatchData":
        return cls(read_input(spark, tables_dir, "match_rows"), as_of)

    def of_season(self, season: str | None) -> "MatchData":
        """The same frames over one season; its tables and ranks do not depend on other seasons."""
        return self if season is None else MatchData(self.raw.where(F.col("season") == season), self.as_of)

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_matches(self.raw)

    @cached_property
    def team_rows(self) -> DataFrame:
        return staging.team_match_rows(self.staged)

    @cached_property
    def features(self) -> DataFrame:
        return staging.match_features(self.raw)

    @cached_property
    def goals_by_day(self) -> DataFrame:
        return staging.goals_by_day(self.raw)

    @cached_property
    def team_totals(self) -> DataFrame:
        """The standings without ranks, for reports that show none."""
        return marts.team_totals(self.team_rows)

    @cached_property
    def standings(self) -> DataFrame:
        return marts.league_standings(self.team_rows, self.as_of)

    @cached_property
    def form(self) -> DataFrame:
        return marts.team_form(self.team_rows, self.as_of)

    @cached_property
    def scorers(self) -> DataFrame:
        return marts.top_scorers(self.team_rows, self.as_of)


MART_TABLES = ["fct_league_standings", "fct_team_form", "fct_top_scorers"]


class StoredMarts:
    """Marts published earlier in the folder `store`, read as they are, all of the same version."""

    def __init__(self, spark: SparkSession, store: str):
        self.standings, self.form, self.scorers = read_together(spark, f"{store}/marts", MART_TABLES)
        self.team_totals = self.standings


def season_marts(spark: SparkSession, tables_dir: str, season: str | None, store: str | None) -> MatchData | StoredMarts:
    """Marts of a season: stored ones if `store` names their folder, else built from raw rows."""
    return StoredMarts(spark, store) if store else MatchData.load(spark, tables_dir).of_season(season)
