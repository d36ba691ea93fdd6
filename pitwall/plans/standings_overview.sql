-- Latest standings per season with leader gap, strength and races completed and remaining.
WITH latest AS (
  SELECT s.* FROM driver_standings s
  JOIN (SELECT series, year, max(round) AS round FROM driver_standings GROUP BY ALL) m
  USING (series, year, round)
), agg AS (
  SELECT series, year, round, max(points) FILTER (WHERE position = 1) AS lp, max(points) AS best
  FROM latest GROUP BY ALL
), prog AS (
  SELECT series, year, count(*) FILTER (WHERE race_date <= DATE '2026-08-31') AS completed,
    count(*) - count(*) FILTER (WHERE race_date <= DATE '2026-08-31') AS remaining
  FROM race_calendar GROUP BY ALL
)
SELECT l.series, l.year, l.round, position, driver, full_name, constructor, points, wins,
  a.lp - points AS gap,
  CASE WHEN a.best = 0 THEN 0.5
       ELSE round_even((0.3::DOUBLE + 0.7::DOUBLE * (points / a.best)) * 10000, 0) / 10000 END AS strength,
  coalesce(p.completed, 0) AS completed, coalesce(p.remaining, 0) AS remaining
FROM latest l JOIN agg a USING (series, year, round) LEFT JOIN prog p USING (series, year)
