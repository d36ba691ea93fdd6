-- Roster name, team and rookie flag for drivers of the latest 2026 standings.
WITH s AS (SELECT * FROM driver_standings WHERE year = 2026),
latest AS (
  SELECT s.* FROM s JOIN (SELECT series, year, max(round) AS round FROM s GROUP BY ALL) m
  USING (series, year, round)
)
SELECT l.series, l.driver, coalesce(r.name, l.driver) AS display_name, r.team AS roster_team,
  r.is_rookie, l.constructor AS team
FROM latest l LEFT JOIN roster r ON r.series = l.series AND r.code = l.driver
WHERE l.driver IS NOT NULL
