-- One row per scheduled race of each season's latest usable schedule payload.
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM feed_payloads ORDER BY payload_id), c AS (
  SELECT * FROM p WHERE source = 'results_api' AND endpoint = 'schedule' AND http_status = 200
    AND body IS NOT NULL AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY series, year ORDER BY fetched_at DESC, payload_id DESC) = 1
), r AS (
  SELECT series, year, unnest(json_extract(body, '$.MRData.RaceTable.Races')::JSON[]) AS race FROM c
  WHERE json_type(json_extract(body, '$.MRData.RaceTable.Races')) = 'ARRAY'
)
SELECT series, year, CASE WHEN regexp_full_match(json_extract_string(race, '$.round'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(race, '$.round') AS INTEGER) END AS round,
  json_extract_string(race, '$.raceName') AS gp_name,
  json_extract_string(race, '$.Circuit.circuitName') AS circuit,
  json_extract_string(race, '$.Circuit.Location.country') AS country,
  TRY_CAST(json_extract_string(race, '$.date') AS DATE) AS race_date
FROM r
