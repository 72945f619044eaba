"""Dashboard reports over match features and the marts.

League selections follow the dashboard: for match-level reports an empty selection
means every row; for league tables and scorer lists it means every league except
the one named exactly ``Championship``; the standings preview shows nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import month_label, week_label
from touchline.operators.ranking import Order, number_rows
from touchline.operators.staging import team_sides

HIDDEN_LEAGUE = "Championship"
CURRENT_SEASON = "2627"
LABELS = {"week": week_label, "month": month_label}


def filter_leagues(df: DataFrame, leagues: Sequence[str] = ()) -> DataFrame:
    """Rows of the listed leagues (exact names); an empty list keeps every row."""
    leagues = list(leagues)
    return df.where(F.col("league").isin(leagues)) if leagues else df


def table_leagues(df: DataFrame, leagues: Sequence[str] = (), hidden: str = HIDDEN_LEAGUE) -> DataFrame:
    """Rows of the listed leagues; an empty list keeps every league but the hidden one."""
    leagues = list(leagues)
    return df.where(F.col("league").isin(leagues)) if leagues else df.where(F.col("league") != hidden)


def _season(df: DataFrame, season: str | None) -> DataFrame:
    return df if season is None else df.where(F.col("season") == season)


def standings_table(standings: DataFrame, season: str | None = CURRENT_SEASON, leagues: Sequence[str] = ()):
    """League table of a season with the dashboard's short column names."""
    return table_leagues(_season(standings, season), leagues).select(
        "league",
        F.col("rank").alias("Rank"),
        F.col("team").alias("Team"),
        F.col("matches_played").alias("MP"),
        F.col("wins").alias("W"),
        F.col("draws").alias("D"),
        F.col("losses").alias("L"),
        F.col("goals_for").alias("GF"),
        F.col("goals_against").alias("GA"),
        F.col("goal_difference").alias("GD"),
        F.col("points").alias("Pts"),
    )


def attack_defence(standings: DataFrame, season: str | None = CURRENT_SEASON, leagues: Sequence[str] = ()):
    """Goals scored, conceded and points per team: the attack-versus-defence scatter."""
    return table_leagues(_season(standings, season), leagues).select(
        "league", "team", "goals_for", "goals_against", "points"
    )


def kpi_sums(feat: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Additive pieces of the headline figures, so that selections can be summed later."""
    return feat.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("total_goals"), F.lit(0)).cast("long").alias("goal_sum"),
        F.count("total_goals").alias("goal_rows"),
        F.coalesce(F.sum("home_goals"), F.lit(0)).cast("long").alias("home_sum"),
        F.coalesce(F.sum("away_goals"), F.lit(0)).cast("long").alias("away_sum"),
    )


def kpi_columns(rows, goal_sum, goal_rows, home_sum, away_sum, leagues):
    """The four headline figures from their additive pieces."""
    scored = home_sum + away_sum
    return [
        rows.cast("long").alias("total_matches"),
        F.when(goal_rows > 0, goal_sum / goal_rows).cast("double").alias("avg_goals"),
        F.when(scored > 0, home_sum * 100.0 / scored).otherwise(F.lit(0.0)).alias("home_goal_pct"),
        leagues.cast("long").alias("active_leagues"),
    ]


def overview_kpis(feat: DataFrame, leagues: Sequence[str] = ()) -> DataFrame:
    """One row: matches, mean goals per match, home share of goals, number of leagues."""
    sel = filter_leagues(feat, leagues)
    sums = sel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("total_goals"), F.lit(0)).alias("goal_sum"),
        F.count("total_goals").alias("goal_rows"),
        F.coalesce(F.sum("home_goals"), F.lit(0)).alias("home_sum"),
        F.coalesce(F.sum("away_goals"), F.lit(0)).alias("away_sum"),
        F.count_distinct("league").alias("n_leagues"),
    )
    c = F.col
    return sums.select(*kpi_columns(c("rows"), c("goal_sum"), c("goal_rows"), c("home_sum"), c("away_sum"), c("n_leagues")))


def mart_kpis(
    standings: DataFrame, scorers: DataFrame, season: str | None = CURRENT_SEASON, leagues: Sequence[str] = ()
) -> DataFrame:
    """Headline figures from the marts alone: matches, goals, goals per match, teams."""
    st = filter_leagues(_season(standings, season), leagues).select("matches_played", F.lit(1).alias("_team"))
    sc = filter_leagues(_season(scorers, season), leagues).select("total_goals")
    both = st.unionByName(sc, allowMissingColumns=True)
    sums = both.agg(
        F.coalesce(F.sum("matches_played"), F.lit(0)).alias("_mp"),
        F.coalesce(F.sum("total_goals"), F.lit(0)).cast("long").alias("total_goals"),
        F.count("_team").alias("teams_tracked"),
    )
    matches = F.floor(F.col("_mp") / 2).cast("long")
    return sums.select(
        matches.alias("total_matches"),
        "total_goals",
        F.when(matches > 0, F.col("total_goals") / matches).otherwise(F.lit(0.0)).alias("avg_goals"),
        "teams_tracked",
    )


def _trend(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mean, sum and count of match totals; the mean of no match is null, the sum 0."""
    goals, matches = F.coalesce(F.sum("goals"), F.lit(0)).cast("long"), F.sum("matches")
    return days.groupBy(*by).agg(
        F.when(matches > 0, goals / matches).alias("avg_goals"), goals.alias("total_goals"), matches.alias("matches")
    )


def goals_trend(days: DataFrame, grain: str = "week", leagues: Sequence[str] = ()) -> DataFrame:
    """Goals per match by week or month label (NaT included), from goals by day."""
    if grain not in LABELS:
        raise ValueError("grain must be 'week' or 'month'")
    return _trend(filter_leagues(days, leagues).withColumn(grain, LABELS[grain]("match_date")), [grain])


def goal_trend_by_league(days: DataFrame) -> DataFrame:
    """Weekly and monthly goal trend of every league, from goals by day."""
    periods = F.array(
        *[F.struct(F.lit(grain).alias("grain"), label("match_date").alias("period")) for grain, label in LABELS.items()]
    )
    return _trend(days.select("league", "goals", "matches", F.inline(periods)), ["league", "grain", "period"])


def home_away_averages(feat: DataFrame, leagues: Sequence[str] = ()) -> DataFrame:
    """Per league: mean home goals and mean away goals per match."""
    return (
        filter_leagues(feat, leagues)
        .groupBy("league")
        .agg(F.avg("home_goals").alias("home_avg"), F.avg("away_goals").alias("away_avg"))
    )


def top_scoring_teams(
    scorers: DataFrame, season: str | None = CURRENT_SEASON, leagues: Sequence[str] = (), k: int = 15
) -> DataFrame:
    """The k highest-scoring teams of each selected league in a season."""
    return (
        table_leagues(_season(scorers, season), leagues)
        .where(F.col("league_rank") <= k)
        .select(
            "league", "league_rank", "team", "total_goals", "goals_per_match", "matches_played", "home_goals", "away_goals"
        )
    )


def venue_goal_split(
    scorers: DataFrame, season: str | None = CURRENT_SEASON, leagues: Sequence[str] = (), k: int = 15
) -> DataFrame:
    """Per league: home and away goals summed over its k highest-scoring teams."""
    return (
        top_scoring_teams(scorers, season, leagues, k)
        .groupBy("league")
        .agg(
            F.coalesce(F.sum("home_goals"), F.lit(0)).cast("long").alias("home_goals"),
            F.coalesce(F.sum("away_goals"), F.lit(0)).cast("long").alias("away_goals"),
        )
    )


def team_stat_sums(feat: DataFrame, by: Sequence[str] = (), teams: DataFrame | None = None) -> DataFrame:
    """Per team (and `by`): matches, goals for and against, wins, draws, venue goals.

    Losses are what remains, so null or unknown results count as losses. `teams` keeps only
    the teams it lists.
    """
    sides = team_sides(feat, [*by, "result"])
    if teams is not None:
        sides = sides.join(teams.select("team"), "team", "left_semi")
    home = F.col("venue") == "home"
    won = (home & (F.col("result") == "H")) | (~home & (F.col("result") == "A"))
    return sides.groupBy(*by, "team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.coalesce(F.sum("goals_for"), F.lit(0)).cast("long").alias("goals_for"),
        F.coalesce(F.sum("goals_against"), F.lit(0)).cast("long").alias("goals_against"),
        F.count_if(F.coalesce(won, F.lit(False))).alias("wins"),
        F.count_if(F.coalesce(F.col("result") == "D", F.lit(False))).alias("draws"),
        F.coalesce(F.sum(F.when(home, F.col("goals_for"))), F.lit(0)).cast("long").alias("home_goals"),
        F.coalesce(F.sum(F.when(~home, F.col("goals_for"))), F.lit(0)).cast("long").alias("away_goals"),
    )


def team_stats(feat: DataFrame, leagues: Sequence[str] = (), teams: DataFrame | None = None) -> DataFrame:
    """Per team name over the selected leagues, across seasons; of the listed `teams` only, if given."""
    sums = team_stat_sums(filter_leagues(feat, leagues), teams=teams)
    return sums.select(
        "team",
        "matches",
        "goals_for",
        "goals_against",
        "wins",
        "draws",
        (F.col("matches") - F.col("wins") - F.col("draws")).alias("losses"),
        "home_goals",
        "away_goals",
    )


def comparison_columns() -> list:
    """Rates of one compared side from its summed team statistics."""
    m = F.col("matches")
    return [
        "team",
        "matches",
        (F.col("goals_for") / m).alias("goals_per_match"),
        (F.col("goals_against") / m).alias("goals_against_per_match"),
        (F.col("wins") * 100.0 / m).alias("win_pct"),
        (F.col("draws") * 100.0 / m).alias("draw_pct"),
        F.when(F.col("goals_for") > 0, F.col("home_goals") * 100.0 / F.col("goals_for"))
        .otherwise(F.lit(0.0))
        .alias("home_goals_pct"),
    ]


def compare_teams(feat: DataFrame, choices: DataFrame, leagues: Sequence[str] = ()) -> DataFrame:
    """Two rows (sides A and B) comparing the chosen teams, or none unless both played.

    `choices` holds (side, team) rows; it is a parameter frame of two rows.
    """
    stats = team_stats(feat, leagues, F.broadcast(choices))
    picked = choices.join(stats, on="team", how="inner").where(F.col("matches") > 0)
    return both_sides(picked, []).select("side", *comparison_columns())


def both_sides(picked: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep a comparison only when both of its sides (A and B) are present.

    Each `by` group holds at most two rows, so the window stays tiny.
    """
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))
    sides = F.size(F.collect_set("side").over(group))
    return picked.withColumn("_sides", sides).where(F.col("_sides") == 2).drop("_sides")


def number_distinct(values: DataFrame, column: str, position: str = "position") -> DataFrame:
    """Distinct values of a column numbered from 1 in code-point order."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    # names with the same first letters are numbered together
    order = Order({"_start": F.col("_start").asc()}, [F.col(column).asc()])
    started = distinct.withColumn("_start", F.substring(column, 1, 4))
    return number_rows(started, [], {position: order}).select(position, column)


def available_leagues(raw: DataFrame, hidden: str = HIDDEN_LEAGUE) -> DataFrame:
    """League names offered for selection, alphabetically, without the hidden one."""
    return number_distinct(raw.where(F.col("league") != hidden), "league")


def list_teams(raw: DataFrame, home: str = "hometeam", away: str = "awayteam") -> DataFrame:
    """Every home or away team name, exactly as written, alphabetically."""
    names = raw.select(F.explode(F.array(F.col(home), F.col(away))).alias("team"))
    return number_distinct(names, "team")


def _first(values: DataFrame, column: str, k: int, kind: str) -> DataFrame:
    top = values.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).limit(k)
    return top.select(
        F.lit(kind).alias("kind"),
        F.row_number().over(Window.orderBy(column)).cast("long").alias("position"),
        F.col(column).alias("value"),
    )


def default_selection(raw: DataFrame, hidden: str = HIDDEN_LEAGUE) -> DataFrame:
    """Initial choices: the first three offered leagues and the first two teams."""
    leagues = _first(raw.where(F.col("league") != hidden), "league", 3, "league")
    names = raw.select(F.explode(F.array("hometeam", "awayteam")).alias("team"))
    return leagues.unionByName(_first(names, "team", 2, "team"))


def standings_preview(
    standings: DataFrame, season: str | None = CURRENT_SEASON, leagues: Sequence[str] = (), k: int = 5
) -> DataFrame:
    """Top k of each of the first three distinct selected leagues, in list order."""
    firsts: list[str] = []
    for name in leagues:
        if name not in firsts:
            firsts.append(name)
        if len(firsts) == 3:
            break
    spark = standings.sparkSession
    picks = spark.createDataFrame([(n, i + 1) for i, n in enumerate(firsts)], "league string, list_position int")
    return (
        _season(standings, season)
        .where(F.col("rank") <= k)
        .join(F.broadcast(picks), on="league", how="inner")
        .select(
            "league", "list_position", "rank", "team", "points", "wins", "draws", "losses", "goals_for", "goals_against"
        )
    )


def recent_matches(feat: DataFrame, leagues: Sequence[str] = (), k: int = 100) -> DataFrame:
    """The k latest matches, null dates last, ties by league and teams; numbered from 1."""
    order = [
        F.col("match_date").desc_nulls_last(),
        F.col("league").asc(),
        F.col("home_team").asc(),
        F.col("away_team").asc(),
    ]
    cols = ["match_date", "league", "home_team", "away_team", "home_goals", "away_goals", "result", "total_goals"]
    top = filter_leagues(feat, leagues).select(*cols).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), *cols)


def with_group_stats(df: DataFrame, by: Sequence[str], stats: DataFrame) -> DataFrame:
    """Attach one-row-per-group statistics; the join lets AQE broadcast or split hot groups."""
    return df.join(stats, on=list(by), how="left")


def standings_zones(standings: DataFrame, top: int = 4, bottom: int = 3, by: Sequence[str] = ("season", "league")):
    """champions_league for the top places, relegation for the bottom ones, else none."""
    teams = standings.groupBy(*by).agg(F.count(F.lit(1)).alias("teams"))
    joined = with_group_stats(standings.select(*by, "team", "rank"), by, teams)
    zone = (
        F.when(F.col("rank") <= top, "champions_league")
        .when(F.col("rank") > F.col("teams") - bottom, "relegation")
        .otherwise("none")
    )
    return joined.select(*by, "team", "rank", "teams", zone.alias("zone"))


def _band(points, q25, q75):
    return F.when(points >= q75, "high").when(points <= q25, "low").otherwise("mid")


def points_bands(standings: DataFrame, by: Sequence[str] = ("season", "league")) -> DataFrame:
    """high at or above the group's upper quartile of points, low at or below the lower."""
    q = standings.groupBy(*by).agg(F.percentile("points", [0.25, 0.75]).alias("_q"))
    q = q.select(*by, F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q75"))
    joined = with_group_stats(standings.select(*by, "team", "points"), by, q)
    return joined.select(*by, "team", "points", "q25", "q75", _band(F.col("points"), F.col("q25"), F.col("q75")).alias("band"))


def approx_points_bands(
    standings: DataFrame, accuracy: int = 10000, by: Sequence[str] = ("season", "league")
) -> DataFrame:
    """points_bands with quartiles from a mergeable sketch (rank error about 1/accuracy)."""
    q = standings.groupBy(*by).agg(F.percentile_approx("points", [0.25, 0.75], accuracy).alias("_q"))
    q = q.select(*by, F.col("_q")[0].cast("double").alias("q25"), F.col("_q")[1].cast("double").alias("q75"))
    joined = with_group_stats(standings.select(*by, "team", "points"), by, q)
    return joined.select(*by, "team", "points", "q25", "q75", _band(F.col("points"), F.col("q25"), F.col("q75")).alias("band"))


def league_pages(
    standings: DataFrame, form: DataFrame, scorers: DataFrame, top: int = 4, bottom: int = 3, k: int = 15
) -> DataFrame:
    """One row per (season, league) of the standings: headline figures, full table, best scorers and form.

    Rows of the three marts meet in one grouping. Lists are ordered by their rank.
    """
    by = ["season", "league"]
    place = F.struct(
        "rank", "team", "matches_played", "wins", "draws", "losses", "goals_for", "goals_against", "goal_difference", "points"
    )
    scorer = F.struct(
        "league_rank", "team", "total_goals", "goals_per_match", "matches_played", "home_goals", "away_goals"
    )
    rows = (
        standings.select(*by, "matches_played", place.alias("_place"))
        .unionByName(
            scorers.select(*by, "total_goals", F.when(F.col("league_rank") <= k, scorer).alias("_scorer")),
            allowMissingColumns=True,
        )
        .unionByName(
            form.select(*by, F.struct("form_rank", "team", "form_last_5", "points_last_5").alias("_form")),
            allowMissingColumns=True,
        )
    )
    pages = rows.groupBy(*by).agg(
        F.floor(F.coalesce(F.sum("matches_played"), F.lit(0)) / 2).cast("long").alias("matches"),
        F.coalesce(F.sum("total_goals"), F.lit(0)).cast("long").alias("goals"),
        *[F.array_sort(F.collect_list(c)).alias(c) for c in ("_place", "_scorer", "_form")],
    )

    def with_zone(row):
        zone = (
            F.when(row["rank"] <= top, "champions_league")
            .when(row["rank"] > F.size("_place") - bottom, "relegation")
            .otherwise("none")
        )
        return row.withField("zone", zone)

    return pages.where(F.size("_place") > 0).select(
        *by,
        "matches",
        "goals",
        F.when(F.col("matches") > 0, F.col("goals") / F.col("matches")).otherwise(F.lit(0.0)).alias("goals_per_match"),
        F.transform("_place", with_zone).alias("standings"),
        F.col("_scorer").alias("top_scorers"),
        F.col("_form").alias("form"),
    )
