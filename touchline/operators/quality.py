"""Data-quality checks: declared table tests and row-level audits of the raw table.

Checks return the failing rows (or counts of them), never just a boolean, so the
offending data can be inspected. Every count is one aggregation per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import normal_name, parse_date_lenient, parse_date_strict, season_code
from touchline.operators.staging import STAGED_COLUMNS, stage_matches


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is null."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values that occur more than once, with their counts."""
    return df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Column tuples (nulls grouped together) that occur more than once."""
    return df.groupBy(*columns).count().where(F.col("count") > 1)


def outside_range(column: str, lo=None, hi=None) -> Column:
    """True for non-null values outside the inclusive bounds; nulls pass."""
    c = F.col(column)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < lo)
    if hi is not None:
        cond = cond | (c > hi)
    return c.isNotNull() & cond


def check_range(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Rows whose non-null value lies outside [lo, hi]."""
    return df.where(outside_range(column, lo, hi))


# The declared tests on staged matches and the marts: (model, test, column, arguments)
DECLARED_TESTS = [
    ("stg_matches", "not_null", "match_id", None),
    ("stg_matches", "unique", "match_id", None),
    ("fct_league_standings", "not_null", "league", None),
    ("fct_league_standings", "not_null", "team", None),
    ("fct_league_standings", "not_null", "matches_played", None),
    ("fct_league_standings", "not_null", "points", None),
    ("fct_league_standings", "not_null", "rank", None),
    ("fct_league_standings", "unique_combination", "season,league,rank", None),
    ("fct_league_standings", "accepted_range", "matches_played", (0, 50)),
    ("fct_team_form", "not_null", "team", None),
    ("fct_team_form", "not_null", "form_last_5", None),
    ("fct_team_form", "not_null", "points_last_5", None),
    ("fct_team_form", "accepted_range", "points_last_5", (0, 15)),
    ("fct_top_scorers", "not_null", "league", None),
    ("fct_top_scorers", "not_null", "team", None),
    ("fct_top_scorers", "not_null", "total_goals", None),
    ("fct_top_scorers", "not_null", "goals_per_match", None),
    ("fct_top_scorers", "not_null", "league_rank", None),
    ("fct_top_scorers", "accepted_range", "total_goals", (0, None)),
]


def quality_report(tables: dict[str, DataFrame], tests=DECLARED_TESTS) -> DataFrame:
    """Failing-row counts of every declared test as (model, test, column_name, failures, passed).

    Not-null and range tests of one table share a single aggregation; each
    uniqueness test is one grouping whose duplicate groups are counted.
    """
    parts = []
    for model in dict.fromkeys(t[0] for t in tests):
        df = tables[model]
        mine = [t for t in tests if t[0] == model]
        counted = [t for t in mine if t[1] in ("not_null", "accepted_range")]
        if counted:
            aggs = []
            for i, (_, test, column, args) in enumerate(counted):
                cond = F.col(column).isNull() if test == "not_null" else outside_range(column, *args)
                aggs.append(F.count_if(cond).alias(f"_t{i}"))
            row = df.agg(*aggs)
            stacked = F.array(
                *[
                    F.struct(
                        F.lit(model).alias("model"),
                        F.lit(test).alias("test"),
                        F.lit(column).alias("column_name"),
                        F.col(f"_t{i}").alias("failures"),
                    )
                    for i, (_, test, column, _) in enumerate(counted)
                ]
            )
            parts.append(row.select(F.inline(stacked)))
        for _, test, column, _ in (t for t in mine if t[1] in ("unique", "unique_combination")):
            dupes = (
                check_unique(df, column) if test == "unique" else check_unique_combination(df, column.split(","))
            )
            parts.append(
                dupes.agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(model).alias("model"), F.lit(test).alias("test"), F.lit(column).alias("column_name"), "failures"
                )
            )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)


def duplicate_match_ids(staged: DataFrame) -> DataFrame:
    """Match keys on more than one staged row, with their rows and distinct full rows.

    Only rows of repeated keys are compared in full.
    """
    return (
        staged.join(check_unique(staged, "match_id").select("match_id"), "match_id", "left_semi")
        .groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*[c for c in STAGED_COLUMNS if c != "match_id"])).alias("distinct_rows"),
        )
    )


def score_issue() -> Column:
    """How a staged row's result contradicts or lacks its score; null when they agree."""
    h, a, r = F.col("home_goals"), F.col("away_goals"), F.col("result")
    scored = h.isNotNull() & a.isNotNull()
    outcome = F.when(h > a, "H").when(h < a, "A").otherwise("D")
    return (
        F.when(scored & r.isin("H", "D", "A") & (r != outcome), "score_mismatch")
        .when(scored & (r.isNull() | ~r.isin("H", "D", "A")), "missing_result")
        .when(~scored & r.isNotNull(), "missing_score")
    )


def result_score_conflicts(staged: DataFrame) -> DataFrame:
    """Staged rows whose result contradicts the score, lacks one, or has no score."""
    cols = ["match_id", "season", "league", "match_date", "home_team", "away_team", "home_goals", "away_goals", "result"]
    return staged.select(*cols, score_issue().alias("issue")).where(F.col("issue").isNotNull())


def unplayed_matches(raw: DataFrame) -> DataFrame:
    """Staged rows without a full score, with the raw goal texts of the same row."""
    staged = stage_matches(raw, carry=("fthg", "ftag"))
    unplayed = F.col("home_goals").isNull() | F.col("away_goals").isNull()
    return staged.where(unplayed).select(
        "match_id", "season", "league", "match_date", "home_team", "away_team", "result", "fthg", "ftag"
    )


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, nulls, blank values, exact distinct values and longest value.

    Columns are unpivoted to (column, value) and counted per value first, so common
    values collapse map-side before anything is shuffled.
    """
    cols = raw.columns
    quoted = [f"`{c}`" for c in cols]
    long = raw.select([F.col(q).cast("string").alias(c) for q, c in zip(quoted, cols)]).unpivot(
        [], quoted, "column_name", "value"
    )
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("value").rlike(r"(?U)^\s*$")
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(blank, F.col("n"))).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )
    # columns of an empty table are listed, too
    listed = raw.sparkSession.createDataFrame(list(enumerate(cols, 1)), "ordinal int, column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")]
    return listed.join(profile, "column_name", "left").select("ordinal", "column_name", *counts, "max_length")


def team_name_variants(raw: DataFrame) -> DataFrame:
    """Names in one (season, league) that differ only by surrounding space or case."""
    names = raw.select("season", "league", F.explode(F.array("hometeam", "awayteam")).alias("name"))
    return (
        names.groupBy("season", "league", normal_name("name").alias("normal_name"))
        .agg(F.array_sort(F.collect_set("name")).alias("variants"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("variants") > 1)
    )


def same_day_conflicts(tm: DataFrame) -> DataFrame:
    """Teams with more than one distinct match on one day of a season and league.

    Hardly any rows share a day, so they are brought together before they are grouped:
    grouping them first would sort every row on its way and save nothing.
    """
    day = ["season", "league", "team", "match_date"]
    return (
        tm.where(F.col("match_date").isNotNull())
        .repartition(*day)
        .groupBy(*day)
        .agg(F.array_sort(F.collect_set("match_id")).alias("match_ids"))
        .where(F.size("match_ids") > 1)
        .select("season", "league", "team", "match_date", F.size("match_ids").cast("long").alias("matches"), "match_ids")
    )


def date_parse_audit(raw: DataFrame) -> DataFrame:
    """Date texts that the strict and the lenient rule do not both read as the same date."""
    texts = raw.where(F.col("date").isNotNull()).groupBy(F.col("date").alias("date_text")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    strict = parse_date_strict("date_text")
    lenient = parse_date_lenient("date_text")
    agree = strict.isNotNull() & lenient.isNotNull() & (strict == lenient)
    return texts.where(~agree).select(
        "date_text", strict.alias("strict_date"), lenient.alias("lenient_date"), "rows"
    )


def outside_season() -> Column:
    """Whether a staged row's date lies outside the season of its feed."""
    return F.coalesce(season_code("match_date") != F.col("season"), F.lit(False))


def season_mismatch_rows(staged: DataFrame) -> DataFrame:
    """Staged matches dated outside the season of the feed they were loaded from."""
    return (
        staged.where(F.col("match_date").isNotNull() & outside_season())
        .withColumn("date_season", season_code("match_date"))
        .groupBy("league_code", "season", "match_date", "home_team", "away_team", "date_season")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
