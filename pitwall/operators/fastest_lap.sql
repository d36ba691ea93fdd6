-- Quickest clean lap per session; ties to the smaller code, then lap.
WITH c AS (
  SELECT DISTINCT * FROM laps WHERE lap_time_ms IS NOT NULL AND lap_time_ms > 60000
), r AS (
  SELECT *, row_number() OVER (PARTITION BY series, year, round, session_type
                               ORDER BY lap_time_ms, driver COLLATE "C", lap_number) AS n
  FROM c
)
SELECT series, year, round, session_type, driver, lap_number, lap_time_ms / 1000 AS lap_time_s
FROM r WHERE n = 1
