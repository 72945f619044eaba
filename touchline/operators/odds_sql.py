"""Reference SQL (DuckDB dialect) for the comparisons with bookmakers' odds."""

_PRICED = r"""
WITH o AS (
  SELECT season, league, hometeam, awayteam, ftr, CAST(oddh AS DOUBLE) AS h, CAST(oddd AS DOUBLE) AS d,
         CAST(odda AS DOUBLE) AS a, TRY_CAST(maxh AS DOUBLE) AS mh, TRY_CAST(maxd AS DOUBLE) AS md,
         TRY_CAST(maxa AS DOUBLE) AS ma
  FROM match_rows
  WHERE ftr IN ('H', 'D', 'A') AND regexp_full_match(oddh, '\d+(\.\d+)?') AND regexp_full_match(oddd, '\d+(\.\d+)?')
    AND regexp_full_match(odda, '\d+(\.\d+)?')
),
p AS (SELECT *, 1 / h + 1 / d + 1 / a AS total FROM o WHERE h > 1 AND d > 1 AND a > 1)
"""

# implied and actual chances and payouts, one UNION ALL branch for each outcome
ODDS_COMPARISON_SQL = _PRICED + r""",
x AS (
  SELECT season, league, 'H' AS outcome, ftr = 'H' AS hit, h AS odds, mh AS best, total FROM p
  UNION ALL SELECT season, league, 'D', ftr = 'D', d, md, total FROM p
  UNION ALL SELECT season, league, 'A', ftr = 'A', a, ma, total FROM p
)
SELECT season, league, outcome, count(*) AS matches, 100 * avg(1 / odds / total) AS implied_pct,
       100.0 * count(*) FILTER (hit) / count(*) AS actual_pct,
       100 * coalesce(sum(odds) FILTER (hit), 0) / count(*) AS payout_pct,
       100 * coalesce(sum(best) FILTER (hit AND best > 1), 0) / nullif(count(*) FILTER (best > 1), 0) AS best_payout_pct
FROM x GROUP BY season, league, outcome
"""

# points won and points expected from the odds
LUCK_TABLE_SQL = _PRICED + r""",
x AS (
  SELECT season, league, hometeam AS team, CASE ftr WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points,
         (3 / h + 1 / d) / total AS expected FROM p
  UNION ALL
  SELECT season, league, awayteam, CASE ftr WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END, (3 / a + 1 / d) / total FROM p
)
SELECT season, league, team, count(*) AS matches, CAST(sum(points) AS BIGINT) AS points,
       sum(expected) AS expected_points, sum(points) - sum(expected) AS luck
FROM x GROUP BY season, league, team
"""
