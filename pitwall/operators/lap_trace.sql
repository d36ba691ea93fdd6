-- Clean laps of the five smallest driver codes per session, labelled m:ss.fff.
WITH c AS (
  SELECT DISTINCT * FROM laps WHERE lap_time_ms IS NOT NULL AND lap_time_ms > 60000
), d AS (
  SELECT series, year, round, session_type, driver,
    row_number() OVER (PARTITION BY series, year, round, session_type ORDER BY driver COLLATE "C") AS n
  FROM (SELECT DISTINCT series, year, round, session_type, driver FROM c)
)
SELECT c.series, c.year, c.round, c.session_type, c.driver, lap_number, lap_time_ms / 1000 AS lap_time_s,
  printf('%d:%02d.%03d', lap_time_ms // 60000, (lap_time_ms % 60000) // 1000, lap_time_ms % 1000) AS label
FROM c JOIN d USING (series, year, round, session_type, driver)
WHERE d.n <= 5
