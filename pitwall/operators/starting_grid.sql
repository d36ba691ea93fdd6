-- Roster numbered by latest 2026 points (0 when absent), ties by roster order.
WITH s AS (SELECT * FROM driver_standings WHERE year = 2026),
latest AS (
  SELECT s.* FROM s JOIN (SELECT series, year, max(round) AS round FROM s GROUP BY ALL) m
  USING (series, year, round)
), p AS (SELECT series, driver, max(points) AS pts FROM latest WHERE driver IS NOT NULL GROUP BY ALL)
SELECT r.series, r.code, r.roster_order, coalesce(p.pts, 0.0) AS points,
  row_number() OVER (PARTITION BY r.series ORDER BY coalesce(p.pts, 0.0) DESC, r.roster_order,
                     r.code COLLATE "C") AS grid
FROM roster r LEFT JOIN p ON p.series = r.series AND p.driver = r.code
