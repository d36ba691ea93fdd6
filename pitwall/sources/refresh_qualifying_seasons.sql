-- Qualifying store refresh; the current season moves on when the race results feed does.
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
), fresh AS (
  SELECT series, year, CASE WHEN regexp_full_match(json_extract_string(race, '$.round'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(race, '$.round') AS INTEGER) END AS round,
    json_extract_string(race, '$.raceName') AS gp_name,
    json_extract_string(race, '$.Circuit.circuitName') AS circuit,
    CASE WHEN regexp_full_match(json_extract_string(q, '$.position'), '[0-9]+') THEN TRY_CAST(json_extract_string(q, '$.position') AS INTEGER) END AS position,
    json_extract_string(q, '$.Driver.code') AS driver,
    json_extract_string(q, '$.Constructor.name') AS constructor,
    json_extract_string(q, '$.Q1') AS q1, json_extract_string(q, '$.Q2') AS q2,
    json_extract_string(q, '$.Q3') AS q3
  FROM e
), lp AS (SELECT DISTINCT ON (payload_id) * FROM feed_payloads ORDER BY payload_id), lc AS (
  SELECT * FROM lp WHERE source = 'results_api' AND endpoint = 'results' AND http_status = 200
    AND body IS NOT NULL AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY series, year ORDER BY fetched_at DESC, payload_id DESC) = 1
), lr AS (
  SELECT series, year, unnest(CASE WHEN json_type(json_extract(body, '$.MRData.RaceTable.Races')) = 'ARRAY'
                                   THEN json_extract(body, '$.MRData.RaceTable.Races')::JSON[] END) AS race
  FROM lc
), fr AS (
  SELECT lc.series, lc.year, coalesce(max(CASE WHEN json_type(json_extract(race, '$.Results')) = 'ARRAY'
      AND json_array_length(json_extract(race, '$.Results')) > 0
      THEN CASE WHEN regexp_full_match(json_extract_string(race, '$.round'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(race, '$.round') AS INTEGER) END END), 0) AS latest_round
  FROM lc LEFT JOIN lr USING (series, year)
  GROUP BY ALL
), fs AS (SELECT series, year, count(*) AS n FROM fresh GROUP BY ALL),
ss AS (SELECT series, year, count(*) AS n, max(round) AS r FROM qualifying_results GROUP BY ALL),
rep AS (
  SELECT fs.series, fs.year FROM fs LEFT JOIN ss USING (series, year) LEFT JOIN fr USING (series, year)
  WHERE fs.n > 0 AND (ss.n IS NULL OR (fs.year = 2026 AND fr.latest_round IS NOT NULL
                                       AND fr.latest_round > coalesce(ss.r, -1)))
)
SELECT series, year, round, gp_name, circuit, position, driver, constructor, q1, q2, q3
FROM qualifying_results r WHERE NOT EXISTS (SELECT 1 FROM rep WHERE rep.series = r.series AND rep.year = r.year)
UNION ALL
SELECT f.* FROM fresh f WHERE EXISTS (SELECT 1 FROM rep WHERE rep.series = f.series AND rep.year = f.year)
