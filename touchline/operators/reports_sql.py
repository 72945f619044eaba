"""Reference SQL (DuckDB dialect) for reports, history views and audits.

Each constant reads the input tables as views named after them and states, in a
different shape from the DataFrame code, what the matching query returns with its
default parameters (season 2627, empty league selection).
"""

from touchline.operators.cleaning_sql import CLEAN_MATCHES_SQL
from touchline.operators.marts_sql import LEAGUE_STANDINGS_SQL, TOP_SCORERS_SQL
from touchline.operators.odds_sql import LUCK_TABLE_SQL, ODDS_COMPARISON_SQL
from touchline.operators.staging_sql import MATCH_FEATURES_SQL, STAGE_MATCHES_SQL, TEAM_MATCH_ROWS_SQL

# zone of every standings row against its group's team count
STANDINGS_ZONES_SQL = f"""
WITH st AS ({LEAGUE_STANDINGS_SQL})
SELECT season, league, team, rank, count(*) OVER (PARTITION BY season, league) AS teams,
       CASE WHEN rank <= 4 THEN 'champions_league'
            WHEN rank > count(*) OVER (PARTITION BY season, league) - 3 THEN 'relegation' ELSE 'none' END AS zone
FROM st
"""

# points bands against linearly interpolated quartiles
POINTS_BANDS_SQL = f"""
WITH st AS ({LEAGUE_STANDINGS_SQL}),
q AS (SELECT season, league, quantile_cont(points, 0.25) AS q25, quantile_cont(points, 0.75) AS q75
      FROM st GROUP BY season, league)
SELECT st.season, st.league, team, points, q25, q75,
       CASE WHEN points >= q75 THEN 'high' WHEN points <= q25 THEN 'low' ELSE 'mid' END AS band
FROM st JOIN q USING (season, league)
"""

# season 2627 table without the Championship, short column names
STANDINGS_TABLE_SQL = f"""
SELECT league, rank AS "Rank", team AS "Team", matches_played AS "MP", wins AS "W", draws AS "D",
       losses AS "L", goals_for AS "GF", goals_against AS "GA", goal_difference AS "GD", points AS "Pts"
FROM ({LEAGUE_STANDINGS_SQL}) WHERE season = '2627' AND league <> 'Championship'
"""

ATTACK_DEFENCE_SQL = f"""
SELECT league, team, goals_for, goals_against, points
FROM ({LEAGUE_STANDINGS_SQL}) WHERE season = '2627' AND league <> 'Championship'
"""

OVERVIEW_KPIS_SQL = f"""
WITH f AS ({MATCH_FEATURES_SQL})
SELECT count(*) AS total_matches, avg(total_goals) AS avg_goals,
       CASE WHEN coalesce(sum(home_goals), 0) + coalesce(sum(away_goals), 0) > 0
            THEN 100.0 * coalesce(sum(home_goals), 0) / (coalesce(sum(home_goals), 0) + coalesce(sum(away_goals), 0))
            ELSE 0.0 END AS home_goal_pct,
       count(DISTINCT league) AS active_leagues
FROM f
"""

MART_KPIS_SQL = f"""
WITH st AS (SELECT * FROM ({LEAGUE_STANDINGS_SQL}) WHERE season = '2627'),
sc AS (SELECT * FROM ({TOP_SCORERS_SQL}) WHERE season = '2627'),
a AS (SELECT CAST(floor(coalesce(sum(matches_played), 0) / 2) AS BIGINT) AS total_matches,
             count(*) AS teams_tracked FROM st),
b AS (SELECT CAST(coalesce(sum(total_goals), 0) AS BIGINT) AS total_goals FROM sc)
SELECT total_matches, total_goals,
       CASE WHEN total_matches > 0 THEN total_goals / total_matches ELSE 0.0 END AS avg_goals, teams_tracked
FROM a, b
"""

WEEKLY_GOAL_TREND_SQL = f"""
SELECT week, avg(total_goals) AS avg_goals, CAST(coalesce(sum(total_goals), 0) AS BIGINT) AS total_goals,
       count(total_goals) AS matches
FROM ({MATCH_FEATURES_SQL}) GROUP BY week
"""

MONTHLY_GOAL_TREND_SQL = f"""
SELECT month, avg(total_goals) AS avg_goals, CAST(coalesce(sum(total_goals), 0) AS BIGINT) AS total_goals,
       count(total_goals) AS matches
FROM ({MATCH_FEATURES_SQL}) GROUP BY month
"""

GOAL_TREND_BY_LEAGUE_SQL = f"""
WITH f AS ({MATCH_FEATURES_SQL})
SELECT league, 'week' AS grain, week AS period, avg(total_goals) AS avg_goals,
       CAST(coalesce(sum(total_goals), 0) AS BIGINT) AS total_goals, count(total_goals) AS matches
FROM f GROUP BY league, week
UNION ALL
SELECT league, 'month', month, avg(total_goals), CAST(coalesce(sum(total_goals), 0) AS BIGINT), count(total_goals)
FROM f GROUP BY league, month
"""

HOME_AWAY_AVERAGES_SQL = f"""
SELECT league, avg(home_goals) AS home_avg, avg(away_goals) AS away_avg FROM ({MATCH_FEATURES_SQL}) GROUP BY league
"""

VENUE_GOAL_SPLIT_SQL = f"""
SELECT league, CAST(coalesce(sum(home_goals), 0) AS BIGINT) AS home_goals,
       CAST(coalesce(sum(away_goals), 0) AS BIGINT) AS away_goals
FROM ({TOP_SCORERS_SQL}) WHERE season = '2627' AND league <> 'Championship' AND league_rank <= 15 GROUP BY league
"""

TOP_SCORING_TEAMS_SQL = f"""
SELECT league, league_rank, team, total_goals, goals_per_match, matches_played, home_goals, away_goals
FROM ({TOP_SCORERS_SQL}) WHERE season = '2627' AND league <> 'Championship' AND league_rank <= 15
"""

TEAM_STATS_SQL = f"""
WITH f AS ({MATCH_FEATURES_SQL}),
s AS (
  SELECT home_team AS team, home_goals AS gf, away_goals AS ga, result = 'H' AS w, result = 'D' AS d,
         home_goals AS hg, NULL::INTEGER AS ag FROM f
  UNION ALL
  SELECT away_team, away_goals, home_goals, result = 'A', result = 'D', NULL::INTEGER, away_goals FROM f
)
SELECT team, count(*) AS matches, CAST(coalesce(sum(gf), 0) AS BIGINT) AS goals_for,
       CAST(coalesce(sum(ga), 0) AS BIGINT) AS goals_against,
       count(*) FILTER (WHERE w) AS wins, count(*) FILTER (WHERE d) AS draws,
       count(*) - count(*) FILTER (WHERE w) - count(*) FILTER (WHERE d) AS losses,
       CAST(coalesce(sum(hg), 0) AS BIGINT) AS home_goals, CAST(coalesce(sum(ag), 0) AS BIGINT) AS away_goals
FROM s GROUP BY team
"""

AVAILABLE_LEAGUES_SQL = """
SELECT row_number() OVER (ORDER BY league) AS position, league
FROM (SELECT DISTINCT league FROM match_rows WHERE league <> 'Championship' AND league IS NOT NULL)
"""

LIST_TEAMS_SQL = """
SELECT row_number() OVER (ORDER BY team) AS position, team
FROM (SELECT hometeam AS team FROM match_rows UNION SELECT awayteam FROM match_rows) WHERE team IS NOT NULL
"""

DEFAULT_SELECTION_SQL = f"""
SELECT 'league' AS kind, position, league AS value FROM ({AVAILABLE_LEAGUES_SQL}) WHERE position <= 3
UNION ALL
SELECT 'team', position, team FROM ({LIST_TEAMS_SQL}) WHERE position <= 2
"""

LEAGUE_SEASON_SUMMARY_SQL = f"""
WITH s AS ({STAGE_MATCHES_SQL}),
t AS (SELECT season, league, count(DISTINCT name) AS teams
      FROM (SELECT season, league, home_team AS name FROM s UNION ALL SELECT season, league, away_team FROM s)
      GROUP BY season, league),
m AS (
  SELECT season, league, count(*) AS matches,
         count(*) FILTER (WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL) AS played,
         CAST(sum(home_goals + away_goals) AS BIGINT) AS goals,
         count(*) FILTER (WHERE result IN ('H', 'D', 'A')) AS decided,
         count(*) FILTER (WHERE result = 'H') AS h, count(*) FILTER (WHERE result = 'D') AS d,
         count(*) FILTER (WHERE result = 'A') AS a,
         min(match_date) AS first_date, max(match_date) AS last_date
  FROM s GROUP BY season, league)
SELECT season, league, matches, teams, played, goals,
       CASE WHEN played > 0 THEN goals / played END AS avg_goals,
       CASE WHEN decided > 0 THEN 100.0 * h / decided END AS home_win_pct,
       CASE WHEN decided > 0 THEN 100.0 * d / decided END AS draw_pct,
       CASE WHEN decided > 0 THEN 100.0 * a / decided END AS away_win_pct,
       first_date, last_date
FROM m JOIN t USING (season, league)
"""

HOME_ADVANTAGE_BY_SEASON_SQL = f"""
WITH s AS ({STAGE_MATCHES_SQL})
SELECT season, count(*) AS matches, count(*) FILTER (WHERE result IN ('H', 'D', 'A')) AS decided,
       CASE WHEN count(*) FILTER (WHERE result IN ('H', 'D', 'A')) > 0 THEN
         100.0 * count(*) FILTER (WHERE result = 'H') / count(*) FILTER (WHERE result IN ('H', 'D', 'A')) END
         AS home_win_pct,
       CASE WHEN count(*) FILTER (WHERE result IN ('H', 'D', 'A')) > 0 THEN
         100.0 * count(*) FILTER (WHERE result = 'D') / count(*) FILTER (WHERE result IN ('H', 'D', 'A')) END
         AS draw_pct,
       CASE WHEN count(*) FILTER (WHERE result IN ('H', 'D', 'A')) > 0 THEN
         100.0 * count(*) FILTER (WHERE result = 'A') / count(*) FILTER (WHERE result IN ('H', 'D', 'A')) END
         AS away_win_pct,
       CASE WHEN coalesce(sum(home_goals), 0) + coalesce(sum(away_goals), 0) > 0
            THEN 100.0 * coalesce(sum(home_goals), 0) / (coalesce(sum(home_goals), 0) + coalesce(sum(away_goals), 0))
            ELSE 0.0 END AS home_goal_pct
FROM s GROUP BY season
"""

HEAD_TO_HEAD_RECORDS_SQL = f"""
WITH s AS (SELECT * FROM ({STAGE_MATCHES_SQL}) WHERE home_team <> away_team),
o AS (
  SELECT league, home_team AS team_1, away_team AS team_2, result = 'H' AS w1, result = 'A' AS w2,
         result = 'D' AS d, home_goals AS g1, away_goals AS g2 FROM s WHERE home_team < away_team
  UNION ALL
  SELECT league, away_team, home_team, result = 'A', result = 'H', result = 'D', away_goals, home_goals
  FROM s WHERE away_team < home_team
)
SELECT league, team_1, team_2, count(*) AS matches, count(*) FILTER (WHERE w1) AS team_1_wins,
       count(*) FILTER (WHERE w2) AS team_2_wins, count(*) FILTER (WHERE d) AS draws,
       CAST(coalesce(sum(g1), 0) AS BIGINT) AS team_1_goals, CAST(coalesce(sum(g2), 0) AS BIGINT) AS team_2_goals
FROM o GROUP BY league, team_1, team_2
"""

SEASON_CHAMPIONS_SQL = f"""
WITH st AS ({LEAGUE_STANDINGS_SQL})
SELECT a.season, a.league, a.team AS champion, a.points AS champion_points, b.team AS runner_up,
       a.points - b.points AS margin
FROM st a LEFT JOIN st b ON a.season = b.season AND a.league = b.league AND b.rank = 2
WHERE a.rank = 1
"""

ALL_TIME_TABLE_SQL = f"""
WITH st AS ({LEAGUE_STANDINGS_SQL}),
a AS (SELECT league, team, count(*) AS seasons, CAST(sum(matches_played) AS BIGINT) AS played,
             CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(draws) AS BIGINT) AS draws,
             CAST(sum(losses) AS BIGINT) AS losses, CAST(sum(points) AS BIGINT) AS points,
             CAST(coalesce(sum(goals_for), 0) AS BIGINT) AS goals_for,
             CAST(coalesce(sum(goals_against), 0) AS BIGINT) AS goals_against,
             count(*) FILTER (WHERE season <> '2627' AND rank = 1) AS titles
      FROM st GROUP BY league, team)
SELECT *, row_number() OVER (PARTITION BY league ORDER BY points DESC, team) AS all_time_rank FROM a
"""

RANK_CHANGE_BY_SEASON_SQL = f"""
WITH st AS ({LEAGUE_STANDINGS_SQL})
SELECT a.season, a.league, a.team, a.rank, b.rank AS prev_rank, b.rank - a.rank AS change
FROM st a LEFT JOIN st b ON a.league = b.league AND a.team = b.team
  AND b.season = lpad(CAST((CAST(substr(a.season, 1, 2) AS INT) + 99) % 100 AS VARCHAR), 2, '0') || substr(a.season, 1, 2)
"""

ZONE_HISTORY_SQL = f"""
SELECT league, team, count(*) AS seasons,
       count(*) FILTER (WHERE zone = 'champions_league') AS champions_league,
       count(*) FILTER (WHERE zone = 'relegation') AS relegation,
       count(*) FILTER (WHERE zone = 'none') AS "none",
       min(rank) AS best_rank, max(rank) AS worst_rank
FROM ({STANDINGS_ZONES_SQL}) WHERE season <> '2627' GROUP BY league, team
"""

DUPLICATE_MATCH_IDS_SQL = f"""
SELECT match_id, count(*) AS rows,
       count(DISTINCT (league, league_code, season, match_date, home_team, away_team, home_goals, away_goals,
                       result, extracted_at)) AS distinct_rows
FROM ({STAGE_MATCHES_SQL}) GROUP BY match_id HAVING count(*) > 1
"""

RESULT_SCORE_CONFLICTS_SQL = f"""
WITH s AS ({STAGE_MATCHES_SQL})
SELECT match_id, season, league, match_date, home_team, away_team, home_goals, away_goals, result, issue
FROM (
  SELECT *, CASE
    WHEN home_goals IS NOT NULL AND away_goals IS NOT NULL AND result IN ('H', 'D', 'A')
         AND result <> CASE WHEN home_goals > away_goals THEN 'H' WHEN home_goals < away_goals THEN 'A' ELSE 'D' END
      THEN 'score_mismatch'
    WHEN home_goals IS NOT NULL AND away_goals IS NOT NULL AND (result IS NULL OR result NOT IN ('H', 'D', 'A'))
      THEN 'missing_result'
    WHEN (home_goals IS NULL OR away_goals IS NULL) AND result IS NOT NULL THEN 'missing_score' END AS issue
  FROM s) WHERE issue IS NOT NULL
"""

SAME_DAY_CONFLICTS_SQL = f"""
SELECT season, league, team, match_date, count(DISTINCT match_id) AS matches,
       list_sort(list(DISTINCT match_id)) AS match_ids
FROM ({TEAM_MATCH_ROWS_SQL}) WHERE match_date IS NOT NULL
GROUP BY season, league, team, match_date HAVING count(DISTINCT match_id) > 1
"""

SEASON_MISMATCH_ROWS_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN month(match_date) >= 8 THEN year(match_date) ELSE year(match_date) - 1 END AS y
  FROM ({STAGE_MATCHES_SQL}) WHERE match_date IS NOT NULL),
c AS (SELECT *, lpad(CAST(y % 100 AS VARCHAR), 2, '0') || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS date_season
      FROM s)
SELECT league_code, season, match_date, home_team, away_team, date_season, count(*) AS rows
FROM c WHERE date_season <> season
GROUP BY league_code, season, match_date, home_team, away_team, date_season
"""

FEED_FETCH_REPORT_SQL = """
WITH p AS (
  SELECT run_id, path, any_value(league_code) AS league_code, count(*) AS attempts,
         bool_or(status = 'ok') AS received,
         arg_max(status, (fetched_at, file_id)) AS last_status,
         arg_max(http_status, (fetched_at, file_id)) AS last_http_status
  FROM feed_files GROUP BY run_id, path)
SELECT *, count(*) OVER (PARTITION BY run_id) AS run_feeds,
       count(*) FILTER (WHERE received) OVER (PARTITION BY run_id) AS run_received,
       count(*) FILTER (WHERE received) OVER (PARTITION BY run_id) = 0 AS all_missing
FROM p
"""

# table after each match day, by brute force: every team's totals up to every date of its group
STANDINGS_BY_MATCHDAY_SQL = f"""
WITH tm AS (SELECT * FROM ({TEAM_MATCH_ROWS_SQL}) WHERE match_date IS NOT NULL),
days AS (SELECT DISTINCT season, league, match_date FROM tm),
teams AS (SELECT DISTINCT season, league, team FROM tm),
state AS (
  SELECT d.season, d.league, t.team, d.match_date, count(*) AS played, CAST(sum(x.points) AS BIGINT) AS points,
         CAST(coalesce(sum(x.goals_for), 0) AS BIGINT) AS goals_for,
         CAST(coalesce(sum(x.goal_diff), 0) AS BIGINT) AS goal_difference
  FROM days d JOIN teams t ON d.season = t.season AND d.league = t.league
  JOIN tm x ON x.season = d.season AND x.league = d.league AND x.team = t.team AND x.match_date <= d.match_date
  GROUP BY d.season, d.league, t.team, d.match_date),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY season, league, match_date
            ORDER BY points DESC, goal_difference DESC, goals_for DESC, team) AS position
  FROM state)
SELECT r.* FROM ranked r
WHERE EXISTS (SELECT 1 FROM tm WHERE tm.season = r.season AND tm.league = r.league AND tm.team = r.team
              AND tm.match_date = r.match_date)
"""

REPORT_SQL = {
    "standings_zones": STANDINGS_ZONES_SQL,
    "points_bands": POINTS_BANDS_SQL,
    "standings_table": STANDINGS_TABLE_SQL,
    "attack_defence": ATTACK_DEFENCE_SQL,
    "overview_kpis": OVERVIEW_KPIS_SQL,
    "mart_kpis": MART_KPIS_SQL,
    "weekly_goal_trend": WEEKLY_GOAL_TREND_SQL,
    "monthly_goal_trend": MONTHLY_GOAL_TREND_SQL,
    "goal_trend_by_league": GOAL_TREND_BY_LEAGUE_SQL,
    "home_away_averages": HOME_AWAY_AVERAGES_SQL,
    "venue_goal_split": VENUE_GOAL_SPLIT_SQL,
    "top_scoring_teams": TOP_SCORING_TEAMS_SQL,
    "team_stats": TEAM_STATS_SQL,
    "available_leagues": AVAILABLE_LEAGUES_SQL,
    "list_teams": LIST_TEAMS_SQL,
    "default_selection": DEFAULT_SELECTION_SQL,
    "league_season_summary": LEAGUE_SEASON_SUMMARY_SQL,
    "home_advantage_by_season": HOME_ADVANTAGE_BY_SEASON_SQL,
    "head_to_head_records": HEAD_TO_HEAD_RECORDS_SQL,
    "season_champions": SEASON_CHAMPIONS_SQL,
    "all_time_table": ALL_TIME_TABLE_SQL,
    "rank_change_by_season": RANK_CHANGE_BY_SEASON_SQL,
    "zone_history": ZONE_HISTORY_SQL,
    "duplicate_match_ids": DUPLICATE_MATCH_IDS_SQL,
    "result_score_conflicts": RESULT_SCORE_CONFLICTS_SQL,
    "same_day_conflicts": SAME_DAY_CONFLICTS_SQL,
    "season_mismatch_rows": SEASON_MISMATCH_ROWS_SQL,
    "feed_fetch_report": FEED_FETCH_REPORT_SQL,
    "standings_by_matchday": STANDINGS_BY_MATCHDAY_SQL,
    "clean_match_history": CLEAN_MATCHES_SQL,
    "luck_table": LUCK_TABLE_SQL,
    "odds_comparison": ODDS_COMPARISON_SQL,
}
