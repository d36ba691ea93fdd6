-- Ten drivers with the lowest mean clean lap per session.
WITH c AS (
  SELECT DISTINCT * FROM laps WHERE lap_time_ms IS NOT NULL AND lap_time_ms > 60000
), m AS (
  SELECT series, year, round, session_type, driver, avg(lap_time_ms / 1000) AS mean_lap_s,
         count(*) AS laps
  FROM c GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY series, year, round, session_type
                               ORDER BY mean_lap_s, driver COLLATE "C") AS rank
  FROM m
)
SELECT series, year, round, session_type, rank, driver, mean_lap_s, laps FROM r WHERE rank <= 10
