-- Mean position-derived points of the team in the same race.
WITH l AS (
  SELECT DISTINCT * FROM race_results
  WHERE position IS NOT NULL AND grid IS NOT NULL AND driver IS NOT NULL
), s AS (
  SELECT *, CASE WHEN position BETWEEN 1 AND 10
                 THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][position] ELSE 0 END::DOUBLE AS points_scored
  FROM l
)
SELECT series, year, round, driver, constructor, points_scored,
       avg(points_scored) OVER (PARTITION BY series, constructor, year, round) AS constructor_avg_points
FROM s
