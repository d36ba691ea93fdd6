-- Every pair of coded drivers in each season's latest snapshot.
WITH latest AS (
  SELECT s.* FROM driver_standings s
  JOIN (SELECT series, year, max(round) AS round FROM driver_standings GROUP BY ALL) m
  USING (series, year, round)
)
SELECT a.series, a.year, a.driver AS driver1, b.driver AS driver2, a.position AS position1,
  b.position AS position2, a.points AS points1, b.points AS points2, a.wins AS wins1,
  b.wins AS wins2, a.constructor AS constructor1, b.constructor AS constructor2,
  abs(trunc(a.points)::INT - trunc(b.points)::INT) AS gap
FROM latest a JOIN latest b
  ON a.series = b.series AND a.year = b.year AND a.driver COLLATE "C" < b.driver COLLATE "C"
WHERE a.driver IS NOT NULL AND b.driver IS NOT NULL
