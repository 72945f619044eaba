"""Each league's all-time records: single matches and runs of results, with all who hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators import staging
from touchline.session import stored

#: The form letters that keep each run going.
RUNS = {"winning_run": "W", "unbeaten_run": "WD", "winless_run": "DL"}
_COLUMNS = ["league", "record", "value", "team", "opponent", "from_date", "to_date"]


def match_feats(decided: DataFrame) -> DataFrame:
    """For each match the size of its win, held by the winner, and its goals, held by the home side."""
    home, away = F.col("home_team"), F.col("away_team")
    won = F.col("result") == "H"
    kinds = F.array(
        F.struct(
            F.lit("biggest_win").alias("record"),
            F.abs(F.col("home_goals") - F.col("away_goals")).alias("value"),
            F.when(won, home).otherwise(away).alias("team"),
            F.when(won, away).otherwise(home).alias("opponent"),
        ),
        F.struct(
            F.lit("most_goals").alias("record"),
            (F.col("home_goals") + F.col("away_goals")).alias("value"),
            home.alias("team"),
            away.alias("opponent"),
        ),
    )
    day = F.col("match_date")
    return decided.select("league", F.inline(kinds), day.alias("from_date"), day.alias("to_date"))


def result_runs(decided: DataFrame) -> DataFrame:
    """Every unbroken run of each team, through all seasons.

    A team's matches follow each other by date, then home and away team. Results that end a
    run are counted along the way, so matches of one run share that count.
    """
    rows = staging.score_outcomes(staging.team_sides(decided, ["league", "match_date", "result"]))
    home = F.col("venue") == "home"
    order = Window.partitionBy("league", "team").orderBy(
        "match_date", F.when(home, F.col("team")).otherwise(F.col("opponent")), F.when(home, F.col("opponent")).otherwise(F.col("team"))
    )
    goes_on = {record: F.col("letter").isin(*letters) for record, letters in RUNS.items()}
    broken = {f"_{record}": F.count_if(~on).over(order.rowsBetween(Window.unboundedPreceding, 0)) for record, on in goes_on.items()}
    kinds = F.array(
        *[F.struct(F.lit(r).alias("record"), on.alias("on"), F.col(f"_{r}").alias("run")) for r, on in goes_on.items()]
    )
    matches = rows.withColumns(broken).select("league", "team", "match_date", F.inline(kinds)).where("on")
    return matches.groupBy("league", "team", "record", "run").agg(
        F.count(F.lit(1)).alias("value"), F.min("match_date").alias("from_date"), F.max("match_date").alias("to_date")
    ).withColumn("opponent", F.lit(None).cast("string"))


def record_book(matches: DataFrame) -> DataFrame:
    """One row per league, record and holder; shared records have several, records of 0 none.

    Runs are stored, since they are read for the records and again for their holders.
    """
    decided = matches.where(F.col("result").isin("H", "D", "A"))
    kinds = match_feats(decided), stored(result_runs(decided), "runs")
    feats = [df.withColumn("value", F.col("value").cast("long")).select(_COLUMNS) for df in kinds]
    feats = feats[0].unionByName(feats[1]).where("value > 0")
    best = feats.groupBy("league", "record").agg(F.max("value").alias("value"))
    best = best.select(*[F.col(c).alias(f"_{c}") for c in best.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("league", "record", "value")]
    return feats.join(best, same, "left_semi")
