-- Typed race results from each season's latest usable results payload.
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM feed_payloads ORDER BY payload_id), c AS (
  SELECT * FROM p WHERE source = 'results_api' AND endpoint = 'results' AND http_status = 200
    AND body IS NOT NULL AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY series, year ORDER BY fetched_at DESC, payload_id DESC) = 1
), r AS (
  SELECT series, year, unnest(json_extract(body, '$.MRData.RaceTable.Races')::JSON[]) AS race FROM c
  WHERE json_type(json_extract(body, '$.MRData.RaceTable.Races')) = 'ARRAY'
), e AS (
  SELECT series, year, race, unnest(json_extract(race, '$.Results')::JSON[]) AS res FROM r
  WHERE json_type(json_extract(race, '$.Results')) = 'ARRAY'
)
SELECT series, year, CASE WHEN regexp_full_match(json_extract_string(race, '$.round'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(race, '$.round') AS INTEGER) END AS round,
  json_extract_string(race, '$.raceName') AS gp_name,
  json_extract_string(race, '$.Circuit.circuitName') AS circuit,
  json_extract_string(res, '$.Driver.code') AS driver,
  json_extract_string(res, '$.Constructor.name') AS constructor,
  CASE WHEN regexp_full_match(json_extract_string(res, '$.grid'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(res, '$.grid') AS INTEGER) END AS grid,
  CASE WHEN regexp_full_match(json_extract_string(res, '$.position'), '[0-9]+') THEN TRY_CAST(json_extract_string(res, '$.position') AS INTEGER) END AS position,
  TRY_CAST(json_extract_string(res, '$.points') AS DOUBLE) AS points,
  json_extract_string(res, '$.status') AS status,
  CASE WHEN regexp_full_match(json_extract_string(res, '$.laps'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(res, '$.laps') AS INTEGER) END AS laps
FROM e
