-- Per session: clean laps, drivers, best lap, fastest driver and lap, top ten by mean pace.
WITH c AS (
  SELECT DISTINCT * FROM laps WHERE lap_time_ms IS NOT NULL AND lap_time_ms > 60000
), s AS (
  SELECT series, year, round, session_type, count(*) AS clean_laps,
    count(DISTINCT driver) AS drivers, min(lap_time_ms / 1000) AS best_lap_s
  FROM c GROUP BY ALL
), f AS (
  SELECT series, year, round, session_type, driver AS fastest_driver, lap_number AS fastest_lap_number
  FROM c
  QUALIFY row_number() OVER (PARTITION BY series, year, round, session_type
                             ORDER BY lap_time_ms, driver COLLATE "C", lap_number) = 1
), m AS (
  SELECT series, year, round, session_type, driver, avg(lap_time_ms / 1000) AS mean_lap_s
  FROM c GROUP BY ALL
), t AS (
  SELECT series, year, round, session_type,
    list(driver ORDER BY mean_lap_s, driver COLLATE "C") FILTER (WHERE rk <= 10) AS top10
  FROM (SELECT *, row_number() OVER (PARTITION BY series, year, round, session_type
                                     ORDER BY mean_lap_s, driver COLLATE "C") AS rk FROM m)
  GROUP BY ALL
)
SELECT s.series, s.year, s.round, s.session_type, clean_laps, drivers, best_lap_s, fastest_driver,
  fastest_lap_number, top10
FROM s LEFT JOIN f USING (series, year, round, session_type) LEFT JOIN t USING (series, year, round, session_type)
