-- Compound, stint and tyre age of every clean lap.
WITH c AS (
  SELECT DISTINCT * FROM laps WHERE lap_time_ms IS NOT NULL AND lap_time_ms > 60000
)
SELECT series, year, round, session_type, driver, lap_number, compound, stint, tyre_life FROM c
