-- Roster entries whose guessed code differs from the feed's code for the same full name.
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM feed_payloads ORDER BY payload_id), c AS (
  SELECT * FROM p WHERE source = 'results_api' AND endpoint = 'drivers' AND year = 2026
    AND http_status = 200 AND body IS NOT NULL AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY series, year ORDER BY fetched_at DESC, payload_id DESC) = 1
), r AS (
  SELECT series, unnest(json_extract(body, '$.MRData.DriverTable.Drivers')::JSON[]) AS d,
    generate_subscripts(json_extract(body, '$.MRData.DriverTable.Drivers')::JSON[], 1) AS i
  FROM c WHERE json_type(json_extract(body, '$.MRData.DriverTable.Drivers')) = 'ARRAY'
), n AS (
  SELECT series, concat_ws(' ', json_extract_string(d, '$.givenName'),
                           json_extract_string(d, '$.familyName')) AS full_name,
    json_extract_string(d, '$.code') AS code, i
  FROM r
  QUALIFY row_number() OVER (PARTITION BY series, full_name ORDER BY i DESC) = 1
)
SELECT ro.series, ro.name, ro.code AS guessed, n.code AS actual
FROM roster ro JOIN n ON n.series = ro.series AND n.full_name = ro.name
WHERE n.code IS NOT NULL AND n.code <> '' AND n.code <> ro.code
