-- Telemetry of each driver's fastest timed race lap, distinct samples.
WITH b AS (
  SELECT series, year, round, driver,
         arg_min(lap_number, (lap_time_ms, lap_number)) AS lap_number
  FROM laps WHERE session_type = 'R' AND lap_time_ms IS NOT NULL
  GROUP BY ALL
)
SELECT DISTINCT t.* FROM telemetry t
JOIN b USING (series, year, round, driver, lap_number)
WHERE t.session_type = 'R'
