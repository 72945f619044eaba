"""How a running season ends: expected final points and chances of finishing high or low.

A team's points per match for the rest of the season are a linear function of what is
known on the cutoff day, fitted on earlier seasons cut on the same day of the year. Final
points then spread around the expected ones, and the chance of a place follows from how
many other teams may finish above or below.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import previous_season, season_start
from touchline.operators import staging
from touchline.session import stored

GROUP = ["season", "league"]
TEAM = [*GROUP, "team"]

#: Mean points a side wins per match, and how many matches a first guess of that is worth.
MEAN_POINTS = 1.37
GUESS_MATCHES = 8.0
#: What each feature adds to the points per match: at first the season so far alone counts.
FEATURES = {"form": 1.0, "goals": 0.0, "last_season": 0.0, "at_home": 0.0, "always": 0.0}
#: So many team seasons' worth of trust in these first weights, and in the spread below.
GUESS_WEIGHT = 20.0
#: Variance of final points for each match that remains.
SPREAD = 2.0


@dataclass(frozen=True)
class Strength:
    """Weights of the features, and the variance of points that each remaining match adds."""

    weights: Sequence[float]
    spread: float


def team_results(matches: DataFrame) -> DataFrame:
    """Home and away rows of decided matches with the points won."""
    decided = matches.where(F.col("result").isin("H", "D", "A"))
    return staging.score_outcomes(staging.team_sides(decided, [*GROUP, "match_date", "result"]))


def _same_day(cutoff: date, season: str) -> Column:
    """The cutoff day, moved to the season of each row."""
    years = season_start("season") - season_start(F.lit(season))
    return F.add_months(F.lit(cutoff), (12 * years).cast("int"))


def season_so_far(results: DataFrame, cutoff: date, season: str) -> DataFrame:
    """For each team season: totals up to the cutoff day, what came later, and the features."""
    early = F.col("match_date") <= _same_day(cutoff, season)
    home = F.col("venue") == "home"
    totals = stored(results.groupBy(*TEAM).agg(
        F.count_if(early).alias("played"),
        F.count_if(early & home).alias("home_played"),
        F.coalesce(F.sum(F.when(early, F.col("points"))), F.lit(0)).cast("long").alias("points"),
        F.coalesce(F.sum(F.when(early, F.col("goal_diff"))), F.lit(0)).alias("goal_diff"),
        F.count_if(~early).alias("later"),
        F.count_if(~early & home).alias("home_later"),
        F.coalesce(F.sum(F.when(~early, F.col("points"))), F.lit(0)).alias("later_points"),
    ), "team-totals")
    trust = F.col("played") + GUESS_MATCHES
    before = totals.select(
        F.col("season").alias("_before"), "league", "team",
        ((F.col("points") + F.col("later_points")) / (F.col("played") + F.col("later")) - MEAN_POINTS).alias("last_season"),
    )
    return (
        totals.withColumn("_before", previous_season("season"))
        .join(before, ["_before", "league", "team"], "left")
        .drop("_before")
        .withColumns(
            {
                "form": (F.col("points") - MEAN_POINTS * F.col("played")) / trust,
                "goals": F.col("goal_diff") / trust,
                "last_season": F.coalesce("last_season", F.lit(0.0)),
                "always": F.lit(1.0),
            }
        )
    )


def fit_strength(past: DataFrame) -> Strength:
    """Weights by least squares over team seasons, drawn towards the first guess; only sums reach the driver."""
    names, guess = list(FEATURES), np.array(list(FEATURES.values()))
    rows = past.where("played > 0 and later > 0").withColumn("at_home", F.col("home_later") / F.col("later") - 0.5)
    # both sides times the matches left, so that the error is one in points
    left = F.sqrt("later")
    missed = (F.col("later_points") / F.col("later") - MEAN_POINTS) * left
    x = [F.col(name) * left for name in names]
    products = [F.sum(a * b) for a in x for b in [*x, missed]]
    sums = rows.agg(F.sum(missed * missed), F.count("*"), *products).first()
    size = len(names)
    total, n = sums[0] or 0.0, sums[1]
    table = np.array([v or 0.0 for v in sums[2:]]).reshape(size, size + 1)
    square, target = table[:, :size], table[:, size]
    trust = GUESS_WEIGHT * np.eye(size)
    weights = np.linalg.solve(square + trust, target + trust @ guess)
    error = total - 2 * weights @ target + weights @ square @ weights
    return Strength(weights.tolist(), float((max(error, 0.0) + GUESS_WEIGHT * SPREAD) / (n + GUESS_WEIGHT)))


def linked_teams(matches: DataFrame) -> DataFrame:
    """(league, team, group): teams that matches link, directly or through others, have the same group.

    A team takes the least name among its opponents' groups until none changes; names of
    groups are followed to their own group each time, so long chains need few rounds.
    """
    pairs = matches.select("league", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("other")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("other")),
    ))).distinct().checkpoint()
    groups = pairs.groupBy("league", "team").agg(F.least(F.min("other"), F.col("team")).alias("group")).checkpoint()
    while True:
        named = groups.select("league", F.col("team").alias("other"), F.col("group").alias("met"))
        met = pairs.join(named, ["league", "other"]).groupBy("league", "team").agg(F.min("met").alias("met"))
        nearest = F.least("group", "met").alias("group")
        nearer = groups.join(met, ["league", "team"]).select("league", "team", nearest, F.col("group").alias("was"))
        follow = nearer.select("league", F.col("team").alias("group"), F.col("group").alias("next"))
        moved = nearer.join(follow, ["league", "group"])
        moved = moved.select("league", "team", F.col("next").alias("group"), "was").checkpoint()
        groups = moved.drop("was")
        if moved.where(F.col("group") != F.col("was")).isEmpty():
            return groups


def fixture_groups(matches: DataFrame) -> DataFrame:
    """(league, team, group_size): how many teams are linked to each by matches, itself included."""
    groups = linked_teams(matches)
    sizes = groups.groupBy("league", "group").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, ["league", "group"]).select("league", "team", "group_size")


def expected_points(teams: DataFrame, strength: Strength) -> DataFrame:
    """`teams` with `expected_points` and the spread (standard deviation) of their final points."""
    rate = F.lit(MEAN_POINTS)
    for name, weight in zip(FEATURES, strength.weights):
        rate += F.col(name) * weight
    rate = F.least(F.greatest(rate, F.lit(0.0)), F.lit(3.0))
    return teams.withColumns(
        {
            "expected_points": F.col("points") + F.col("remaining") * rate,
            # decided teams keep a little, so that equal ones share their places
            "spread": F.sqrt(F.col("remaining") * strength.spread + 0.01),
        }
    )


def _below(points: Column) -> Column:
    """Chance of fewer final points: the normal distribution, by a logistic curve within 0.0002 of it."""
    z = (points - F.col("expected_points")) / F.col("spread")
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))


def place_chances(teams: DataFrame, places: dict[str, int]) -> DataFrame:
    """`teams` with the chance in percent of being among the first n (or last, for negative n) of the league.

    For each number of points x, the chance that fewer than n others finish above x comes from sums
    over the league: with r the odds of each team to do so, the chance of exactly m is the
    product of all (1 - chance) times the sum over all choices of m teams of their r
    multiplied, which follows from the sums of r, r^2 and r^3. A team's own part is taken off.
    Chances of a league add up to n times 100, or to 100 for each of fewer teams.
    """
    ends = teams.groupBy("league").agg(
        F.floor(F.min(F.col("expected_points") - 4 * F.col("spread"))).alias("low"),
        F.ceil(F.max(F.col("expected_points") + 4 * F.col("spread"))).alias("high"),
        F.count("*").alias("size"),
    )
    levels = teams.join(ends, "league").withColumn("x", F.explode(F.sequence("low", "high")))
    levels = levels.withColumn("exact", _below(F.col("x") + 0.5) - _below(F.col("x") - 0.5))
    above = 1 - _below(F.col("x") + 0.5) + F.col("exact") / 2
    levels = levels.withColumn("above", F.least(F.greatest(above, F.lit(1e-4)), F.lit(1 - 1e-4)))

    def parts(side: str) -> dict[str, Column]:
        chance = F.col("above") if side == "first" else 1 - F.col("above")
        odds = chance / (1 - chance)
        return {f"{side}_none": F.log(1 - chance)} | {f"{side}_{m}": F.pow(odds, F.lit(m)) for m in (1, 2, 3)}

    own = {name: part for side in ("first", "last") for name, part in parts(side).items()}
    levels = levels.withColumns(own)
    sums = levels.groupBy("league", "x").agg(*[F.sum(name).alias(f"all_{name}") for name in own])
    others = levels.join(sums, ["league", "x"]).withColumns({name: F.col(f"all_{name}") - F.col(name) for name in own})

    def at_most(side: str, n: int) -> Column:
        one, two, three = (F.col(f"{side}_{m}") for m in (1, 2, 3))
        choices = [F.lit(1.0), one, (one * one - two) / 2, (one * one * one - 3 * one * two + 2 * three) / 6]
        total = sum(choices[1:n], choices[0])
        return F.least(F.greatest(F.exp(F.col(f"{side}_none")) * total, F.lit(0.0)), F.lit(1.0))

    sides = {name: at_most("first" if n > 0 else "last", abs(n)) for name, n in places.items()}
    chances = others.groupBy("league", "team", "size").agg(
        *[F.least(F.sum(F.col("exact") * chance) / F.sum("exact"), F.lit(1.0)).alias(name) for name, chance in sides.items()]
    )
    totals = chances.groupBy("league").agg(*[F.sum(name).alias(f"sum_{name}") for name in places])

    def scaled(name: str, n: int) -> Column:
        wanted, found, size = F.least(F.lit(float(n)), F.col("size")), F.col(f"sum_{name}"), F.col("size")
        down = F.col(name) * wanted / found
        up = 1 - F.try_divide((1 - F.col(name)) * (size - wanted), size - found)
        return 100 * F.when(found >= wanted, down).otherwise(F.coalesce(up, F.lit(1.0)))

    chances = chances.join(totals, "league").select(
        "league", "team", *[scaled(name, abs(n)).alias(name) for name, n in places.items()]
    )
    return teams.join(chances, ["league", "team"])


def season_forecast(matches: DataFrame, season: str, cutoff: date) -> DataFrame:
    """Expected final points and chances of each team of a season, from what was known on the cutoff day.

    `matches` has one row per match (season, league, match_date, home_team, away_team, home_goals,
    away_goals, result). Every team plays every other of its group at home and away; a
    group is the teams that this season's matches so far link. A season without matches
    by then gives no rows. Earlier seasons need not exist.
    """
    known = matches.where(
        (season_start("season") < season_start(F.lit(season)))
        | ((F.col("season") == season) & (F.col("match_date") <= F.lit(cutoff)))
    )
    listed = stored(known.where(F.col("season") == season), "season-matches")
    progress = stored(season_so_far(team_results(known), cutoff, season), "progress")
    strength = fit_strength(progress.where(F.col("season") != season))

    sides = staging.team_sides(listed.where(F.col("result").isin("H", "D", "A")), ["league"])
    met = sides.groupBy("league", "team").agg(
        F.count_distinct("venue", "opponent").alias("met"),
        F.count_distinct(F.when(F.col("venue") == "home", F.col("opponent"))).alias("met_at_home"),
    )
    now = progress.where(F.col("season") == season).drop("season")
    teams = fixture_groups(listed).join(met, ["league", "team"], "left").join(now, ["league", "team"], "left")
    teams = teams.fillna(0).withColumn("always", F.lit(1.0))
    remaining = 2 * (F.col("group_size") - 1) - F.col("met")
    at_home = F.try_divide(F.col("group_size") - 1 - F.col("met_at_home"), remaining) - 0.5
    teams = teams.withColumns({"remaining": remaining, "at_home": F.coalesce(at_home, F.lit(0.0))})
    teams = expected_points(teams, strength).select("league", "team", "points", "remaining", "expected_points", "spread")
    return place_chances(teams.checkpoint(), {"title_pct": 1, "top_four_pct": 4, "relegation_pct": -3}).drop("spread")
