-- Team DNF rate over its previous ten rows in driver-then-time order.
WITH l AS (
  SELECT DISTINCT * FROM race_results
  WHERE position IS NOT NULL AND grid IS NOT NULL AND driver IS NOT NULL
), s AS (
  SELECT *, CASE WHEN coalesce(contains(status, 'Finished') OR contains(status, 'Lap'), false)
                 THEN 0 ELSE 1 END AS dnf
  FROM l
)
SELECT series, year, round, driver, constructor, dnf,
  avg(dnf) OVER (PARTITION BY series, constructor ORDER BY driver COLLATE "C", year, round, position
                 ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS constructor_dnf_rate
FROM s
