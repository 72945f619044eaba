"""The three marts: league standings, team form and top scorers.

Each mart is one aggregation of team-match rows per (season, league, team)
followed by exact positions inside each (season, league). Grouping by season as
well as league lets one job rank every season of a multi-season raw table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import rounded_ratio, season_start
from touchline.operators.ranking import Order, number_rows
from touchline.operators.staging import score_outcomes

DEFAULT_AS_OF = datetime(2027, 1, 10, 6, 0, 0, tzinfo=timezone.utc)
GROUP = ("season", "league")
# rows that a task looks at together when it leaves out old matches
STRETCH = 200_000

STANDINGS_COLUMNS = [
    "season",
    "league",
    "team",
    "matches_played",
    "wins",
    "draws",
    "losses",
    "points",
    "goals_for",
    "goals_against",
    "goal_difference",
    "rank",
    "calculated_at",
]

FORM_COLUMNS = [
    "season",
    "league",
    "team",
    "form_last_5",
    "points_last_5",
    "goals_for_last_5",
    "goals_against_last_5",
    "goal_diff_last_5",
    "form_percentage",
    "form_rank",
    "calculated_at",
]

SCORER_COLUMNS = [
    "season",
    "league",
    "team",
    "matches_played",
    "total_goals",
    "goals_per_match",
    "home_goals",
    "away_goals",
    "home_goals_pct",
    "away_goals_pct",
    "max_goals_in_match",
    "high_scoring_matches",
    "league_rank",
    "efficiency_rank",
    "calculated_at",
]


def calculated_at(as_of: datetime | None = None) -> Column:
    """Build-time stamp for mart rows: the given instant, or the query's current time."""
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def team_totals(tm: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Per team: rows played and sums of outcomes, goals and per-match goal difference."""
    return tm.groupBy(*by, "team").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum("win").cast("long").alias("wins"),
        F.sum("draw").cast("long").alias("draws"),
        F.sum("loss").cast("long").alias("losses"),
        F.sum("points").cast("long").alias("points"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        F.sum("goal_diff").cast("long").alias("goal_difference"),
    )


def rank_standings(totals: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Unique position by points, goal difference, goals for (nulls first), then team."""
    order = Order(
        {"points": F.col("points").desc(), "goal_difference": F.col("goal_difference").desc_nulls_first()},
        [F.col("goals_for").desc_nulls_first(), F.col("team").asc()],
    )
    return number_rows(totals, by, {"rank": order})


def league_standings(tm: DataFrame, as_of: datetime | None = DEFAULT_AS_OF, by: Sequence[str] = GROUP) -> DataFrame:
    """The league table of every group in `by` (season and league by default)."""
    ranked = rank_standings(team_totals(tm, by), by)
    return ranked.withColumn("calculated_at", calculated_at(as_of)).select(
        *by, *[c for c in STANDINGS_COLUMNS if c not in ("season", "league")]
    )


def without_old_matches(tm: DataFrame, n: int, team: Sequence[str]) -> DataFrame:
    """`tm` without most of the rows that cannot be among the newest n of their `team`.

    Each task goes through its rows in stretches and leaves out those with n newer ones in the
    same stretch. Tables mostly hold a season's matches together, so few rows are left to move;
    in any other order more are left, but never too few.
    """

    def newest(rows: pa.Table) -> pa.Table:
        days = rows["match_date"].cast(pa.int32()).fill_null(np.iinfo(np.int32).max).to_numpy()
        # equal values have equal numbers, and so have nulls
        codes = [rows[c].combine_chunks().dictionary_encode("encode").indices.to_numpy() for c in team]
        order = np.lexsort([-days, *codes])
        changes = np.any([code[order[1:]] != code[order[:-1]] for code in codes], axis=0)
        place = np.arange(len(order))
        start = np.maximum.accumulate(np.where(np.append(True, changes), place, 0))
        # rows of the same day as the nth stay, since other columns decide between them
        days = days[order]
        nth = days[np.minimum(start + n - 1, len(order) - 1)]
        kept = np.empty(len(order), bool)
        kept[order] = (place - start < n) | (days == nth)
        return rows.filter(pa.array(kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= STRETCH:
                yield from newest(pa.Table.from_batches(held)).to_batches()
                held, size = [], 0
        if size:
            yield from newest(pa.Table.from_batches(held)).to_batches()

    return tm.mapInArrow(run, tm.schema)


def last_n_matches(tm: DataFrame, n: int = 5, by: Sequence[str] = GROUP) -> DataFrame:
    """Each team's newest n rows (null dates count as newest), numbered 1..n as `rn`.

    A team's rows are brought together before they are sorted. Otherwise every task would sort
    its whole share of the input first, which goes to disk when the share is larger than its memory.
    """
    newest_first = Window.partitionBy(*by, "team").orderBy(
        F.col("match_date").desc_nulls_first(),
        F.col("match_id").asc(),
        F.col("venue").asc(),
        F.col("result").asc_nulls_first(),
        F.col("goals_for").asc_nulls_first(),
        F.col("goals_against").asc_nulls_first(),
    )
    together = without_old_matches(tm, n, [*by, "team"]).repartition(*by, "team")
    return together.withColumn("rn", F.row_number().over(newest_first)).where(F.col("rn") <= n)


def team_form(
    tm: DataFrame, as_of: datetime | None = DEFAULT_AS_OF, n: int = 5, by: Sequence[str] = GROUP
) -> DataFrame:
    """Last n results newest first with their totals; teams with fewer than n rows are dropped.

    Rows are moved to their team, so they are kept short: match keys as bytes, which have the
    order of their hex digits, and outcomes only of the rows that count.
    """
    short = tm.select(
        *by, "team", "match_date", F.unhex("match_id").alias("match_id"), "venue", "result", "goals_for", "goals_against"
    )
    recent = score_outcomes(last_n_matches(short, n, by))
    letters = F.transform(F.array_sort(F.collect_list(F.struct("rn", "letter"))), lambda s: s["letter"])
    form = (
        recent.groupBy(*by, "team")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.array_join(letters, "").alias("form_last_5"),
            F.sum("points").cast("long").alias("points_last_5"),
            F.sum("goals_for").cast("long").alias("goals_for_last_5"),
            F.sum("goals_against").cast("long").alias("goals_against_last_5"),
            F.sum("goal_diff").cast("long").alias("goal_diff_last_5"),
        )
        .where(F.col("_rows") == n)
        .withColumn("form_percentage", rounded_ratio("points_last_5", F.lit(3 * n), 1, 100))
    )
    order = Order(
        {"points_last_5": F.col("points_last_5").desc(), "goal_diff_last_5": F.col("goal_diff_last_5").desc_nulls_first()},
        [F.col("team").asc()],
    )
    ranked = number_rows(form, by, {"form_rank": order})
    return ranked.withColumn("calculated_at", calculated_at(as_of)).select(
        *by, *[c for c in FORM_COLUMNS if c not in ("season", "league")]
    )


def scoring_stats(tm: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Per team: matches, goal total, mean, venue split, best match and 3+ goal matches."""
    goals = F.col("goals_for")
    home = F.col("venue") == "home"
    return tm.groupBy(*by, "team").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum(goals).cast("long").alias("total_goals"),
        F.count(goals).alias("_scored_rows"),
        F.avg(goals).alias("_mean"),
        F.sum(F.when(home, goals)).cast("long").alias("home_goals"),
        F.sum(F.when(~home, goals)).cast("long").alias("away_goals"),
        F.max(goals).alias("max_goals_in_match"),
        F.count_if(goals >= 3).alias("high_scoring_matches"),
    )


def top_scorers(
    tm: DataFrame, as_of: datetime | None = DEFAULT_AS_OF, min_matches: int = 5, by: Sequence[str] = GROUP
) -> DataFrame:
    """Teams ranked by goals, with exactly rounded rates and an efficiency rank for regulars.

    Both ranks use the unrounded mean; the efficiency rank numbers every team and is
    then hidden for teams with fewer than `min_matches` rows, so it may have gaps.
    """
    stats = scoring_stats(tm, by).withColumns(
        {
            "goals_per_match": rounded_ratio("total_goals", "_scored_rows", 2),
            "home_goals_pct": rounded_ratio("home_goals", "total_goals", 1, 100),
            "away_goals_pct": rounded_ratio("away_goals", "total_goals", 1, 100),
        }
    )
    total, mean, team = F.col("total_goals").desc_nulls_first(), F.col("_mean").desc_nulls_first(), F.col("team").asc()
    ranked = number_rows(
        stats,
        by,
        {
            "league_rank": Order({"total_goals": total, "_mean": mean}, [team]),
            "_efficiency": Order({"_mean": mean}, [team]),
        },
    )
    return ranked.withColumns(
        {
            "efficiency_rank": F.when(F.col("matches_played") >= min_matches, F.col("_efficiency")),
            "calculated_at": calculated_at(as_of),
        }
    ).select(*by, *[c for c in SCORER_COLUMNS if c not in ("season", "league")])


def ordered_mart(mart: DataFrame, rank: str) -> DataFrame:
    """A mart in reading order: by league, then season from the oldest, then place."""
    return mart.orderBy("league", season_start("season"), "season", rank)


def mart_positions(mart: DataFrame, rank: str) -> DataFrame:
    """(position, season, league, team, rank): where each row stands in the ordered mart, from 1.

    Places have no gaps within a league season, so the number of rows of earlier ones is
    all that must be added; only counts are put in order.
    """
    sizes = mart.groupBy("league", "season").agg(F.count(F.lit(1)).alias("rows"))
    leagues = sizes.groupBy("league").agg(F.sum("rows").alias("_league_rows"))
    before = F.coalesce(F.sum("_league_rows").over(Window.orderBy("league").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    order = Window.partitionBy("league").orderBy(season_start("season"), "season").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("rows").over(order), F.lit(0))
    offsets = sizes.join(leagues.select("league", before.alias("_before")), "league")
    offsets = offsets.select("league", "season", (F.col("_before") + earlier).alias("_before"))
    return mart.join(offsets, ["league", "season"]).select(
        (F.col("_before") + F.col(rank)).alias("position"), "season", "league", "team", F.col(rank).alias("rank")
    )
