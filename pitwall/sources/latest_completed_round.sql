-- Highest round with non-empty results in each season's latest usable results payload.
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM feed_payloads ORDER BY payload_id), c AS (
  SELECT * FROM p WHERE source = 'results_api' AND endpoint = 'results' AND http_status = 200
    AND body IS NOT NULL AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY series, year ORDER BY fetched_at DESC, payload_id DESC) = 1
), r AS (
  SELECT series, year, unnest(CASE WHEN json_type(json_extract(body, '$.MRData.RaceTable.Races')) = 'ARRAY'
                                   THEN json_extract(body, '$.MRData.RaceTable.Races')::JSON[] END) AS race
  FROM c
)
SELECT c.series, c.year, coalesce(max(CASE WHEN json_type(json_extract(race, '$.Results')) = 'ARRAY'
    AND json_array_length(json_extract(race, '$.Results')) > 0
    THEN CASE WHEN regexp_full_match(json_extract_string(race, '$.round'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(race, '$.round') AS INTEGER) END END), 0) AS latest_round
FROM c LEFT JOIN r USING (series, year)
GROUP BY ALL
