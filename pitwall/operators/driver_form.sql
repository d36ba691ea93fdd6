-- Rolling form per driver over previous rows, across seasons, current row excluded.
WITH l AS (
  SELECT DISTINCT * FROM race_results
  WHERE position IS NOT NULL AND grid IS NOT NULL AND driver IS NOT NULL
), s AS (
  SELECT *, CASE WHEN position BETWEEN 1 AND 10
                 THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][position] ELSE 0 END::DOUBLE AS pts,
         CASE WHEN position = 1 THEN 1 ELSE 0 END AS won,
         CASE WHEN position <= 3 THEN 1 ELSE 0 END AS podium
  FROM l
)
SELECT series, year, round, driver, position,
  avg(pts) OVER (PARTITION BY series, driver ORDER BY year, round, position
                 ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling_points,
  avg(won) OVER (PARTITION BY series, driver ORDER BY year, round, position
                 ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rolling_win_rate,
  avg(podium) OVER (PARTITION BY series, driver ORDER BY year, round, position
                    ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rolling_podium_rate
FROM s
