"""Reference SQL (DuckDB dialect) for the three marts, used by the tests as an independent check."""

from touchline.operators.staging_sql import TEAM_MATCH_ROWS_SQL

# league table per (season, league) with a unique position
LEAGUE_STANDINGS_SQL = r"""
WITH tm AS (""" + TEAM_MATCH_ROWS_SQL + r"""),
agg AS (
  SELECT season, league, team, count(*) AS matches_played,
         CAST(sum(win) AS BIGINT) AS wins, CAST(sum(draw) AS BIGINT) AS draws,
         CAST(sum(loss) AS BIGINT) AS losses, CAST(sum(points) AS BIGINT) AS points,
         CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against,
         CAST(sum(goal_diff) AS BIGINT) AS goal_difference
  FROM tm GROUP BY season, league, team
)
SELECT *, row_number() OVER (PARTITION BY season, league
          ORDER BY points DESC, goal_difference DESC NULLS FIRST, goals_for DESC NULLS FIRST, team) AS rank,
       TIMESTAMPTZ '2027-01-10 06:00:00+00' AS calculated_at
FROM agg
"""

# last five results per team; percentage rounded half up on exact integers
TEAM_FORM_SQL = r"""
WITH tm AS (""" + TEAM_MATCH_ROWS_SQL + r"""),
n AS (
  SELECT *, row_number() OVER (PARTITION BY season, league, team
            ORDER BY match_date DESC NULLS FIRST, match_id, venue, result NULLS FIRST,
                     goals_for NULLS FIRST, goals_against NULLS FIRST) AS rn
  FROM tm
), f AS (
  SELECT season, league, team, count(*) AS c,
         string_agg(letter, '' ORDER BY rn) AS form_last_5,
         CAST(sum(points) AS BIGINT) AS points_last_5,
         CAST(sum(goals_for) AS BIGINT) AS goals_for_last_5,
         CAST(sum(goals_against) AS BIGINT) AS goals_against_last_5,
         CAST(sum(goal_diff) AS BIGINT) AS goal_diff_last_5
  FROM n WHERE rn <= 5 GROUP BY season, league, team
)
SELECT season, league, team, form_last_5, points_last_5, goals_for_last_5, goals_against_last_5, goal_diff_last_5,
       ((2000 * points_last_5 + 3 * 5) // (2 * 3 * 5)) / 10.0 AS form_percentage,
       row_number() OVER (PARTITION BY season, league
          ORDER BY points_last_5 DESC, goal_diff_last_5 DESC NULLS FIRST, team) AS form_rank,
       TIMESTAMPTZ '2027-01-10 06:00:00+00' AS calculated_at
FROM f WHERE c = 5
"""

# scoring table; rounding half up done on integers so that it is exact
TOP_SCORERS_SQL = r"""
WITH tm AS (""" + TEAM_MATCH_ROWS_SQL + r"""),
s AS (
  SELECT season, league, team, count(*) AS matches_played,
         CAST(sum(goals_for) AS BIGINT) AS total_goals, count(goals_for) AS scored,
         avg(goals_for) AS mean,
         CAST(sum(CASE WHEN venue = 'home' THEN goals_for END) AS BIGINT) AS home_goals,
         CAST(sum(CASE WHEN venue = 'away' THEN goals_for END) AS BIGINT) AS away_goals,
         max(goals_for) AS max_goals_in_match,
         CAST(count(*) FILTER (WHERE goals_for >= 3) AS BIGINT) AS high_scoring_matches
  FROM tm GROUP BY season, league, team
)
SELECT season, league, team, matches_played, total_goals,
       CASE WHEN scored > 0 THEN ((200 * total_goals + scored) // (2 * scored)) / 100.0 END AS goals_per_match,
       home_goals, away_goals,
       CASE WHEN total_goals > 0 THEN ((2000 * home_goals + total_goals) // (2 * total_goals)) / 10.0 END
         AS home_goals_pct,
       CASE WHEN total_goals > 0 THEN ((2000 * away_goals + total_goals) // (2 * total_goals)) / 10.0 END
         AS away_goals_pct,
       max_goals_in_match, high_scoring_matches,
       row_number() OVER (PARTITION BY season, league ORDER BY total_goals DESC NULLS FIRST,
                          mean DESC NULLS FIRST, team) AS league_rank,
       CASE WHEN matches_played >= 5 THEN row_number() OVER (PARTITION BY season, league
            ORDER BY mean DESC NULLS FIRST, team) END AS efficiency_rank,
       TIMESTAMPTZ '2027-01-10 06:00:00+00' AS calculated_at
FROM s
"""
