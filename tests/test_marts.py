"""Staging and the three marts against reference SQL, on generated and dirty tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_matches_sql
from touchline.operators import marts, staging
from touchline.operators.marts_sql import LEAGUE_STANDINGS_SQL, TEAM_FORM_SQL, TOP_SCORERS_SQL
from touchline.operators.staging_sql import MATCH_FEATURES_SQL, STAGE_MATCHES_SQL, TEAM_MATCH_ROWS_SQL

SCALES = ["sf0.001", "odd"]


def _raw(spark, root, scale):
    return spark.read.parquet(os.path.join(root, scale, "match_rows.parquet"))


@pytest.mark.parametrize("scale", SCALES)
def test_staging_matches_sql(spark, data_root, scale):
    raw = _raw(spark, data_root, scale)
    tables = os.path.join(data_root, scale)
    assert assert_matches_sql(staging.stage_matches(raw), STAGE_MATCHES_SQL, tables) == raw.count()
    tm = staging.team_match_rows(staging.stage_matches(raw))
    assert assert_matches_sql(tm, TEAM_MATCH_ROWS_SQL, tables) == 2 * raw.count()
    assert assert_matches_sql(staging.match_features(raw), MATCH_FEATURES_SQL, tables) == raw.count()


@pytest.mark.parametrize("scale", SCALES)
def test_marts_match_sql(spark, data_root, scale):
    raw = _raw(spark, data_root, scale)
    tables = os.path.join(data_root, scale)
    tm = staging.team_match_rows(staging.stage_matches(raw))
    assert assert_matches_sql(marts.league_standings(tm), LEAGUE_STANDINGS_SQL, tables) > 0
    assert assert_matches_sql(marts.team_form(tm), TEAM_FORM_SQL, tables) > 0
    assert assert_matches_sql(marts.top_scorers(tm), TOP_SCORERS_SQL, tables) > 0
