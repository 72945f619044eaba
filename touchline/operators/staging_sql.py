"""Reference SQL (DuckDB dialect) for staging, used by the tests as an independent check.

Each constant reads the raw table as a view named ``match_rows`` and states the same
result as the DataFrame operator in a different shape (UNION ALL instead of inline,
plain windows instead of numbering by counts).
"""

# staged matches: key, strict date (pivot 70), goals rounded half to even
STAGE_MATCHES_SQL = r"""
WITH p AS (
  SELECT *,
         regexp_matches(date, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$') AS ok,
         regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$', 1) AS dd,
         regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$', 2) AS mm,
         regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$', 3) AS yy,
         TRY_CAST(fthg AS DOUBLE) AS hg, TRY_CAST(ftag AS DOUBLE) AS ag
  FROM match_rows
)
SELECT md5(coalesce(date, '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(hometeam, '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(awayteam, '_dbt_utils_surrogate_key_null_')) AS match_id,
       league, league_code, season,
       CASE WHEN ok THEN TRY_CAST(strptime(
            CASE WHEN length(yy) = 4 THEN yy WHEN CAST(yy AS INT) >= 70 THEN '19' || yy ELSE '20' || yy END
            || '-' || lpad(mm, 2, '0') || '-' || lpad(dd, 2, '0'), '%Y-%m-%d') AS DATE) END AS match_date,
       hometeam AS home_team, awayteam AS away_team,
       CASE WHEN isfinite(hg) THEN CAST(round_even(hg, 0) AS INTEGER) END AS home_goals,
       CASE WHEN isfinite(ag) THEN CAST(round_even(ag, 0) AS INTEGER) END AS away_goals,
       ftr AS result, extracted_at
FROM p
"""

# two scored rows per staged match, written as a UNION ALL of the two venues
TEAM_MATCH_ROWS_SQL = r"""
WITH s AS (""" + STAGE_MATCHES_SQL + r"""),
t AS (
  SELECT match_id, season, league, match_date, home_team AS team, away_team AS opponent, 'home' AS venue,
         home_goals AS goals_for, away_goals AS goals_against, result,
         coalesce(result = 'H', false) AS w, coalesce(result = 'D', false) AS d, coalesce(result = 'A', false) AS l
  FROM s
  UNION ALL
  SELECT match_id, season, league, match_date, away_team, home_team, 'away',
         away_goals, home_goals, result,
         coalesce(result = 'A', false), coalesce(result = 'D', false), coalesce(result = 'H', false)
  FROM s
)
SELECT match_id, season, league, match_date, team, opponent, venue, goals_for, goals_against, result,
       CASE WHEN w THEN 3 WHEN d THEN 1 ELSE 0 END AS points,
       CAST(w AS INTEGER) AS win, CAST(d AS INTEGER) AS draw, CAST(l AS INTEGER) AS loss,
       CASE WHEN w THEN 'W' WHEN d THEN 'D' ELSE 'L' END AS letter,
       goals_for - goals_against AS goal_diff
FROM t
"""

# dashboard features: lenient date (pivot 69), labels and total goals
MATCH_FEATURES_SQL = r"""
WITH p AS (
  SELECT *,
         regexp_matches(date, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$') AS ok,
         regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$', 1) AS dd,
         regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$', 2) AS mm,
         regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$', 3) AS yy,
         TRY_CAST(fthg AS DOUBLE) AS hg, TRY_CAST(ftag AS DOUBLE) AS ag
  FROM match_rows
), q AS (
  SELECT *,
         CASE WHEN ok THEN TRY_CAST(strptime(
              CASE WHEN length(yy) = 4 THEN yy WHEN CAST(yy AS INT) >= 69 THEN '19' || yy ELSE '20' || yy END
              || '-' || lpad(mm, 2, '0') || '-' || lpad(dd, 2, '0'), '%Y-%m-%d') AS DATE) END AS md,
         CASE WHEN isfinite(hg) THEN CAST(round_even(hg, 0) AS INTEGER) END AS h,
         CASE WHEN isfinite(ag) THEN CAST(round_even(ag, 0) AS INTEGER) END AS a
  FROM p
)
SELECT league, league_code, season, hometeam AS home_team, awayteam AS away_team,
       h AS home_goals, a AS away_goals, ftr AS result, md AS match_date,
       coalesce(strftime(md, '%Y-%m'), 'NaT') AS month,
       coalesce(strftime(CAST(date_trunc('week', md) AS DATE), '%Y-%m-%d') || '/' ||
                strftime(CAST(date_trunc('week', md) AS DATE) + 6, '%Y-%m-%d'), 'NaT') AS week,
       h + a AS total_goals
FROM q
"""
