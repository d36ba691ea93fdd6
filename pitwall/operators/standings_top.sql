-- Top ten of each season's latest standings snapshot.
WITH latest AS (
  SELECT s.* FROM driver_standings s
  JOIN (SELECT series, year, max(round) AS round FROM driver_standings GROUP BY ALL) m
  USING (series, year, round)
)
SELECT series, year, round, position, driver, full_name, constructor, points, wins
FROM latest WHERE position <= 10
