"""What bookmakers expected against what happened.

A match counts when its result and all three of its odds can be read. The chance that odds
imply is their inverse, scaled so that the three outcomes of a match sum to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTCOMES = {"H": ("oddh", "maxh"), "D": ("oddd", "maxd"), "A": ("odda", "maxa")}


def read_odds(text) -> Column:
    """Decimal odds above 1 written as plain digits; null for any other text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"^[0-9]+(\.[0-9]+)?\z") & (c.try_cast("double") > 1), c.try_cast("double"))


def priced_matches(raw: DataFrame) -> DataFrame:
    """Matches with a result and three readable odds: odds, best odds and implied chance per outcome."""
    odds = {o: read_odds(column) for o, (column, _) in OUTCOMES.items()}
    best = {o: read_odds(column) for o, (_, column) in OUTCOMES.items()}
    read = raw.where(F.col("ftr").isin(*OUTCOMES)).select(
        "season", "league", "hometeam", "awayteam", F.col("ftr").alias("result"),
        *[c.alias(f"odds_{o}") for o, c in odds.items()], *[c.alias(f"best_{o}") for o, c in best.items()],
    )
    inverse = {o: 1 / F.col(f"odds_{o}") for o in OUTCOMES}
    total = inverse["H"] + inverse["D"] + inverse["A"]
    return read.dropna(subset=[f"odds_{o}" for o in OUTCOMES]).withColumns(
        {f"chance_{o}": inverse[o] / total for o in OUTCOMES}
    )


def odds_comparison(raw: DataFrame) -> DataFrame:
    """Per season, league and outcome: implied and actual chance, and the mean payout of a stake of 1."""
    outcomes = F.array(
        *[
            F.struct(
                F.lit(o).alias("outcome"),
                F.col(f"chance_{o}").alias("chance"),
                F.when(F.col("result") == o, 1).otherwise(0).alias("happened"),
                F.col(f"odds_{o}").alias("odds"),
                F.col(f"best_{o}").alias("best"),
            )
            for o in OUTCOMES
        ]
    )
    rows = priced_matches(raw).select("season", "league", F.inline(outcomes))
    return rows.groupBy("season", "league", "outcome").agg(
        F.count(F.lit(1)).alias("matches"),
        (F.avg("chance") * 100).alias("implied_pct"),
        (F.avg("happened") * 100).alias("actual_pct"),
        (F.avg(F.col("happened") * F.col("odds")) * 100).alias("payout_pct"),
        (F.avg(F.col("happened") * F.col("best")) * 100).alias("best_payout_pct"),
    )


def luck_table(raw: DataFrame) -> DataFrame:
    """Each team's points against the points that the odds of its matches led one to expect."""

    def side(team: str, wins: str) -> Column:
        points = F.when(F.col("result") == wins, 3).when(F.col("result") == "D", 1).otherwise(0)
        expected = 3 * F.col(f"chance_{wins}") + F.col("chance_D")
        return F.struct(F.col(team).alias("team"), points.alias("points"), expected.alias("expected"))

    sides = priced_matches(raw).select(
        "season", "league", F.inline(F.array(side("hometeam", "H"), side("awayteam", "A")))
    )
    sums = sides.groupBy("season", "league", "team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("points").alias("points"),
        F.sum("expected").alias("expected_points"),
    )
    return sums.withColumn("luck", F.col("points") - F.col("expected_points"))
