-- Mean finish per driver and exact circuit name, attached to every labelled row.
WITH l AS (
  SELECT DISTINCT * FROM race_results
  WHERE position IS NOT NULL AND grid IS NOT NULL AND driver IS NOT NULL
)
SELECT series, year, round, driver, circuit, position,
       avg(position) OVER (PARTITION BY series, driver, circuit) AS circuit_avg_pos
FROM l
