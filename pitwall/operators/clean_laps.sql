-- Distinct timed laps over one minute, with seconds; NaN speed traps as NULL.
WITH c AS (
  SELECT DISTINCT * FROM laps WHERE lap_time_ms IS NOT NULL AND lap_time_ms > 60000
)
SELECT series, year, round, session_type, driver, lap_number, lap_time_ms,
  lap_time_ms / 1000 AS lap_time_s, compound, tyre_life, stint,
  CASE WHEN isnan(speed_i1) THEN NULL ELSE speed_i1 END AS speed_i1,
  CASE WHEN isnan(speed_i2) THEN NULL ELSE speed_i2 END AS speed_i2,
  CASE WHEN isnan(speed_fl) THEN NULL ELSE speed_fl END AS speed_fl,
  CASE WHEN isnan(speed_st) THEN NULL ELSE speed_st END AS speed_st,
  is_personal_best
FROM c
