-- Keyword classifier of circuit names, first matching list wins.
WITH n AS (SELECT DISTINCT circuit, lower(circuit) AS lc FROM race_calendar WHERE circuit IS NOT NULL)
SELECT circuit,
  CASE
    WHEN lc LIKE '%monaco%' OR lc LIKE '%azerbaijan%' OR lc LIKE '%singapore%' OR lc LIKE '%miami%'
      OR lc LIKE '%las vegas%' OR lc LIKE '%jeddah%' OR lc LIKE '%baku%' THEN 'street'
    WHEN lc LIKE '%monza%' OR lc LIKE '%spa%' OR lc LIKE '%silverstone%' OR lc LIKE '%austria%'
      OR lc LIKE '%canada%' THEN 'power'
    WHEN lc LIKE '%hungary%' OR lc LIKE '%japan%' OR lc LIKE '%suzuka%' OR lc LIKE '%cota%'
      OR lc LIKE '%united states%' OR lc LIKE '%mexico%' OR lc LIKE '%são paulo%'
      OR lc LIKE '%brazil%' THEN 'technical'
    WHEN lc LIKE '%bahrain%' OR lc LIKE '%spain%' OR lc LIKE '%barcelona%' OR lc LIKE '%abu dhabi%'
      OR lc LIKE '%qatar%' OR lc LIKE '%netherlands%' OR lc LIKE '%zandvoort%'
      OR lc LIKE '%lusail%' THEN 'high_downforce'
    ELSE 'technical'
  END AS circuit_type
FROM n
