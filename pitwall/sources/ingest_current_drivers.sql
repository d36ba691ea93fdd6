-- Current entrants per series from the latest usable timing-feed driver list.
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM feed_payloads ORDER BY payload_id), c AS (
  SELECT * FROM p WHERE source = 'timing_api' AND endpoint = 'drivers' AND http_status = 200
    AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY series ORDER BY fetched_at DESC, payload_id DESC) = 1
), r AS (
  SELECT series, unnest(body::JSON[]) AS d, generate_subscripts(body::JSON[], 1) AS i FROM c
), k AS (
  SELECT series, i, json_extract_string(d, '$.name_acronym') AS driver,
    CASE WHEN json_extract(d, '$.full_name') IS NULL THEN '' ELSE json_extract_string(d, '$.full_name') END AS full_name,
    CASE WHEN json_extract(d, '$.team_name') IS NULL THEN '' ELSE json_extract_string(d, '$.team_name') END AS team,
    TRY_CAST(json_extract_string(d, '$.driver_number') AS INTEGER) AS number
  FROM r
)
SELECT series, driver, full_name, team, number FROM k
WHERE driver IS NOT NULL AND driver <> ''
QUALIFY row_number() OVER (PARTITION BY series, driver ORDER BY i) = 1
