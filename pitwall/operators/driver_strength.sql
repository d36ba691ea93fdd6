-- Relative strength from points: 0.3 + 0.7 * points / best, 4 places half-even.
SELECT s.series, s.year, s.round, position, driver, points,
  CASE WHEN m.best = 0 THEN 0.5 ELSE round_even((0.3::DOUBLE + 0.7::DOUBLE * (points / m.best)) * 10000, 0) / 10000 END AS strength
FROM driver_standings s
JOIN (SELECT series, year, round, max(points) AS best FROM driver_standings GROUP BY ALL) m
USING (series, year, round)
