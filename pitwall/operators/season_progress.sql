-- Races completed by 2026-08-31, total and remaining per season.
SELECT series, year, count(*) AS total,
  count(*) FILTER (WHERE race_date <= DATE '2026-08-31') AS completed,
  count(*) - count(*) FILTER (WHERE race_date <= DATE '2026-08-31') AS remaining
FROM race_calendar GROUP BY ALL
