-- Points gap to the leader of the same snapshot.
SELECT s.series, s.year, s.round, position, driver, points, l.lp - points AS gap,
  trunc(l.lp - points)::INT AS gap_int
FROM driver_standings s
LEFT JOIN (SELECT series, year, round, max(points) FILTER (WHERE position = 1) AS lp
           FROM driver_standings GROUP BY ALL) l USING (series, year, round)
