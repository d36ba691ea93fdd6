-- Next race per season as of 2026-08-31: index min(completed, total - 1) in round order.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY series, year ORDER BY round) AS idx,
    count(*) FILTER (WHERE race_date <= DATE '2026-08-31') OVER (PARTITION BY series, year) AS done,
    count(*) OVER (PARTITION BY series, year) AS total
  FROM race_calendar
)
SELECT r.series, r.year, r.round, r.gp_name, r.circuit, r.race_date,
  coalesce(c.layout_class, 'unknown') AS circuit_type
FROM r LEFT JOIN circuits c ON r.circuit = c.circuit_name
WHERE idx = least(done + 1, total)
