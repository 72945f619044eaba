"""One trustworthy row per match, and the rows that cannot be trusted with their reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import normal_name
from touchline.operators.quality import outside_season, score_issue
from touchline.session import stored

GROUP = ["season", "league"]
MATCH = [*GROUP, "match_date", "home_team", "away_team"]


def _same(columns: list[str], suffix: str) -> list[Column]:
    return [F.col(c).eqNullSafe(F.col(c + suffix)) for c in columns]


def other_spellings(staged: DataFrame) -> DataFrame:
    """(season, league, name, spelling): names of a league season that are written in another way more often.

    Names are the same if their normal forms are. On a tie the first spelling by code points counts.
    """
    names = staged.select(*GROUP, F.explode(F.array("home_team", "away_team")).alias("name"))
    counted = names.groupBy(*GROUP, "name").agg(F.count(F.lit(1)).alias("_rows"))
    teams = counted.groupBy(*GROUP, normal_name("name").alias("_normal")).agg(
        F.min_by("name", F.struct(-F.col("_rows"), "name")).alias("spelling"), F.collect_list("name").alias("_names")
    )
    several = teams.where(F.size("_names") > 1).select(*GROUP, F.explode("_names").alias("name"), "spelling")
    return several.where(F.col("name") != F.col("spelling"))


def unify_names(staged: DataFrame) -> DataFrame:
    """Staged rows with one spelling for each team of a league season.

    Few names need another spelling. They are stored first, so that their true size is known
    and matches need not be moved to meet them.
    """
    spellings = stored(other_spellings(staged), "spellings")
    for team in ("home_team", "away_team"):
        known = spellings.select(*[F.col(c).alias(f"{c}_{team}") for c in spellings.columns])
        same = _same(GROUP, f"_{team}") + [F.col(team) == F.col(f"name_{team}")]
        staged = staged.join(known, same, "left").withColumn(team, F.coalesce(f"spelling_{team}", team)).drop(*known.columns)
    return staged


def clean_matches(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Matches with the number of rows behind each, and quarantined staged rows with `reasons`.

    Rows without a valid date, dated outside their season or with a result that does not fit
    the score are quarantined; so are all rows of a match that disagree on score or result.
    Quarantined rows also have their teams as they were written, in `listed_home` and `listed_away`.
    Matches are worked out once and stored, since most uses read them several times.
    """
    reasons = F.array(
        F.when(F.col("match_date").isNull(), "bad_date"),
        F.when(F.col("match_date").isNotNull() & outside_season(), "wrong_season"),
        F.when(score_issue().isNotNull(), "score_conflict"),
    )
    listed = staged.withColumns({"listed_home": F.col("home_team"), "listed_away": F.col("away_team")})
    # generated, not plain: a filter on a plain column repeats its whole expression, and each date is parsed many times
    rows = unify_names(listed).select("*", F.inline(F.array(F.struct(F.array_compact(reasons).alias("reasons")))))
    sound = rows.where(F.size("reasons") == 0)
    # few rows are repeats, so they are grouped after they have met, not before
    goals, rows_of_match = ["home_goals", "away_goals"], F.count(F.lit(1))
    met = sound.select(*MATCH, *goals).repartition(*MATCH).groupBy(*MATCH)
    equal = [(F.min(c) == F.max(c)) & (F.count(c) == rows_of_match) | (F.count(c) == 0) for c in goals]
    found = met.agg(*[F.min(c).alias(c) for c in goals], rows_of_match.alias("copies"), (equal[0] & equal[1]).alias("_agree"))
    matches, agree = stored(found, "matches"), F.col("_agree")
    disputed = stored(matches.where(~agree).select(*[F.col(c).alias(c + "_disputed") for c in MATCH]), "disputed-matches")
    contradictory = sound.join(disputed, _same(MATCH, "_disputed"), "left_semi")
    quarantined = rows.where(F.size("reasons") > 0).unionByName(
        contradictory.withColumn("reasons", F.array(F.lit("contradictory")))
    )
    # sound rows have the result that their score says
    home, away = F.col("home_goals"), F.col("away_goals")
    result = F.when(home > away, "H").when(home < away, "A").when(home == away, "D")
    return matches.where(agree).select(*MATCH, *goals, result.alias("result"), "copies"), quarantined
