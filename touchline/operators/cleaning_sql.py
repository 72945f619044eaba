"""Reference SQL (DuckDB dialect) for cleaned matches."""

from touchline.operators.staging_sql import STAGE_MATCHES_SQL

# one row per undisputed match; names unified by a ranked list of spellings
CLEAN_MATCHES_SQL = f"""
WITH s AS ({STAGE_MATCHES_SQL}),
n AS (SELECT season, league, home_team AS name FROM s UNION ALL SELECT season, league, away_team FROM s),
r AS (SELECT season, league, name, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS normal, count(*) AS c
      FROM n GROUP BY ALL),
best AS (SELECT season, league, name,
                first_value(name) OVER (PARTITION BY season, league, normal ORDER BY c DESC, name) AS spelling FROM r),
u AS (
  SELECT s.* REPLACE (h.spelling AS home_team, a.spelling AS away_team),
         year(match_date) - CASE WHEN month(match_date) >= 8 THEN 0 ELSE 1 END AS y
  FROM s JOIN best h ON s.season = h.season AND s.league = h.league AND s.home_team = h.name
         JOIN best a ON s.season = a.season AND s.league = a.league AND s.away_team = a.name
),
sound AS (
  SELECT * FROM u
  WHERE match_date IS NOT NULL AND season = lpad(CAST(y % 100 AS VARCHAR), 2, '0') || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0')
    AND CASE WHEN home_goals IS NULL OR away_goals IS NULL THEN result IS NULL
             ELSE result IS NOT DISTINCT FROM CASE WHEN home_goals > away_goals THEN 'H'
                                                   WHEN home_goals < away_goals THEN 'A' ELSE 'D' END END
)
SELECT season, league, match_date, home_team, away_team, any_value(home_goals) AS home_goals,
       any_value(away_goals) AS away_goals, any_value(result) AS result, count(*) AS copies
FROM sound GROUP BY season, league, match_date, home_team, away_team
HAVING count(DISTINCT coalesce(CAST(home_goals AS VARCHAR), '-') || ':' || coalesce(CAST(away_goals AS VARCHAR), '-')
                      || ':' || coalesce(result, '-')) = 1
"""
