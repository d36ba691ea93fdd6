-- Typed qualifying results from each season's latest usable qualifying payload.
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM feed_payloads ORDER BY payload_id), c AS (
  SELECT * FROM p WHERE source = 'results_api' AND endpoint = 'qualifying' AND http_status = 200
    AND body IS NOT NULL AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY series, year ORDER BY fetched_at DESC, payload_id DESC) = 1
), r AS (
  SELECT series, year, unnest(json_extract(body, '$.MRData.RaceTable.Races')::JSON[]) AS race FROM c
  WHERE json_type(json_extract(body, '$.MRData.RaceTable.Races')) = 'ARRAY'
), e AS (
  SELECT series, year, race, unnest(json_extract(race, '$.QualifyingResults')::JSON[]) AS q FROM r
  WHERE json_type(json_extract(race, '$.QualifyingResults')) = 'ARRAY'
)
SELECT series, year, CASE WHEN regexp_full_match(json_extract_string(race, '$.round'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(race, '$.round') AS INTEGER) END AS round,
  json_extract_string(race, '$.raceName') AS gp_name,
  json_extract_string(race, '$.Circuit.circuitName') AS circuit,
  CASE WHEN regexp_full_match(json_extract_string(q, '$.position'), '[0-9]+') THEN TRY_CAST(json_extract_string(q, '$.position') AS INTEGER) END AS position,
  json_extract_string(q, '$.Driver.code') AS driver,
  json_extract_string(q, '$.Constructor.name') AS constructor,
  json_extract_string(q, '$.Q1') AS q1, json_extract_string(q, '$.Q2') AS q2,
  json_extract_string(q, '$.Q3') AS q3
FROM e
