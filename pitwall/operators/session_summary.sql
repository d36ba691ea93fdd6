-- Clean laps, drivers and best clean lap per session.
WITH c AS (
  SELECT DISTINCT * FROM laps WHERE lap_time_ms IS NOT NULL AND lap_time_ms > 60000
)
SELECT series, year, round, session_type, count(*) AS clean_laps,
  count(DISTINCT driver) AS drivers, min(lap_time_ms / 1000) AS best_lap_s
FROM c GROUP BY ALL
