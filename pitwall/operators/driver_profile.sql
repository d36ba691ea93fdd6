-- Driver profile scaled 0-100 per dimension within each series.
WITH l AS (
  SELECT DISTINCT * FROM race_results
  WHERE position IS NOT NULL AND grid IS NOT NULL AND driver IS NOT NULL
), s AS (
  SELECT *, CASE WHEN position BETWEEN 1 AND 10
                 THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][position] ELSE 0 END::DOUBLE AS pts,
    grid - position AS gained,
    CASE
      WHEN lower(circuit) LIKE '%monaco%' OR lower(circuit) LIKE '%azerbaijan%'
        OR lower(circuit) LIKE '%singapore%' OR lower(circuit) LIKE '%miami%'
        OR lower(circuit) LIKE '%las vegas%' OR lower(circuit) LIKE '%jeddah%'
        OR lower(circuit) LIKE '%baku%' THEN 'street'
      WHEN lower(circuit) LIKE '%monza%' OR lower(circuit) LIKE '%spa%'
        OR lower(circuit) LIKE '%silverstone%' OR lower(circuit) LIKE '%austria%'
        OR lower(circuit) LIKE '%canada%' THEN 'power'
      WHEN lower(circuit) LIKE '%hungary%' OR lower(circuit) LIKE '%japan%'
        OR lower(circuit) LIKE '%suzuka%' OR lower(circuit) LIKE '%cota%'
        OR lower(circuit) LIKE '%united states%' OR lower(circuit) LIKE '%mexico%'
        OR lower(circuit) LIKE '%são paulo%' OR lower(circuit) LIKE '%brazil%' THEN 'technical'
      WHEN lower(circuit) LIKE '%bahrain%' OR lower(circuit) LIKE '%spain%'
        OR lower(circuit) LIKE '%barcelona%' OR lower(circuit) LIKE '%abu dhabi%'
        OR lower(circuit) LIKE '%qatar%' OR lower(circuit) LIKE '%netherlands%'
        OR lower(circuit) LIKE '%zandvoort%' OR lower(circuit) LIKE '%lusail%' THEN 'high_downforce'
      ELSE 'technical' END AS ctype
  FROM l
), a AS (
  SELECT series, driver, count(*) AS n, avg(pts) AS mean_pts,
    avg(pts) FILTER (WHERE ctype = 'street') AS m_street, count(*) FILTER (WHERE ctype = 'street') AS c_street,
    avg(pts) FILTER (WHERE ctype = 'power') AS m_power, count(*) FILTER (WHERE ctype = 'power') AS c_power,
    avg(pts) FILTER (WHERE ctype = 'technical') AS m_technical,
    count(*) FILTER (WHERE ctype = 'technical') AS c_technical,
    avg(pts) FILTER (WHERE ctype = 'high_downforce') AS m_hd,
    count(*) FILTER (WHERE ctype = 'high_downforce') AS c_hd,
    stddev_samp(position) AS sd, avg(gained) AS gain
  FROM s GROUP BY ALL HAVING count(*) >= 5
), raw AS (
  SELECT series, driver,
    round_even((CASE WHEN c_street >= 2 THEN m_street ELSE 0.7::DOUBLE * mean_pts END) * 100, 0) / 100 AS street,
    round_even((CASE WHEN c_power >= 2 THEN m_power ELSE 0.7::DOUBLE * mean_pts END) * 100, 0) / 100 AS power,
    round_even((CASE WHEN c_technical >= 2 THEN m_technical ELSE 0.7::DOUBLE * mean_pts END) * 100, 0) / 100 AS technical,
    round_even((CASE WHEN c_hd >= 2 THEN m_hd ELSE 0.7::DOUBLE * mean_pts END) * 100, 0) / 100 AS high_downforce,
    round_even((greatest(0, 20 - sd)) * 100, 0) / 100 AS consistency,
    round_even((greatest(0, 10 + gain)) * 100, 0) / 100 AS race_craft
  FROM a
), b AS (
  SELECT series,
    min(street) AS lo1, max(street) AS hi1, min(power) AS lo2, max(power) AS hi2,
    min(technical) AS lo3, max(technical) AS hi3, min(high_downforce) AS lo4, max(high_downforce) AS hi4,
    min(consistency) AS lo5, max(consistency) AS hi5, min(race_craft) AS lo6, max(race_craft) AS hi6
  FROM raw GROUP BY ALL
), prof AS (
  SELECT raw.series, driver,
    CASE WHEN hi1 = lo1 THEN 50.0 ELSE round_even(((street - lo1) / (hi1 - lo1) * 100) * 10, 0) / 10 END AS street,
    CASE WHEN hi2 = lo2 THEN 50.0 ELSE round_even(((power - lo2) / (hi2 - lo2) * 100) * 10, 0) / 10 END AS power,
    CASE WHEN hi3 = lo3 THEN 50.0 ELSE round_even(((technical - lo3) / (hi3 - lo3) * 100) * 10, 0) / 10 END AS technical,
    CASE WHEN hi4 = lo4 THEN 50.0 ELSE round_even(((high_downforce - lo4) / (hi4 - lo4) * 100) * 10, 0) / 10 END AS high_downforce,
    CASE WHEN hi5 = lo5 THEN 50.0 ELSE round_even(((consistency - lo5) / (hi5 - lo5) * 100) * 10, 0) / 10 END AS consistency,
    CASE WHEN hi6 = lo6 THEN 50.0 ELSE round_even(((race_craft - lo6) / (hi6 - lo6) * 100) * 10, 0) / 10 END AS race_craft
  FROM raw JOIN b USING (series)
), dims AS (
  SELECT series, driver, d.name, d.v, d.o FROM prof,
  LATERAL (VALUES ('street', street, 0), ('power', power, 1), ('technical', technical, 2),
                  ('high_downforce', high_downforce, 3), ('consistency', consistency, 4),
                  ('race_craft', race_craft, 5)) d(name, v, o)
), ext AS (
  SELECT series, driver, arg_max(name, (v, -o)) AS best, max(v) AS best_value,
    arg_min(name, (v, o)) AS worst, min(v) AS worst_value
  FROM dims GROUP BY ALL
)
SELECT * FROM prof
