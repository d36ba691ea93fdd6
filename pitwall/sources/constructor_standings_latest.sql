-- Each season's highest-round constructors' table.
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM feed_payloads ORDER BY payload_id), c AS (
  SELECT * FROM p WHERE source = 'results_api' AND endpoint = 'constructorStandings' AND http_status = 200
    AND body IS NOT NULL AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY series, year, round ORDER BY fetched_at DESC, payload_id DESC) = 1
), f AS (
  SELECT payload_id, fetched_at, series, year, json_extract(body, '$.MRData.StandingsTable.StandingsLists[0]') AS lst
  FROM c
), e AS (
  SELECT payload_id, fetched_at, series, year, CASE WHEN regexp_full_match(json_extract_string(lst, '$.round'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(lst, '$.round') AS INTEGER) END AS lround,
    unnest(json_extract(lst, '$.ConstructorStandings')::JSON[]) AS s
  FROM f WHERE json_type(json_extract(lst, '$.ConstructorStandings')) = 'ARRAY'
), w AS (
  SELECT * FROM e
  QUALIFY dense_rank() OVER (PARTITION BY series, year, lround ORDER BY fetched_at DESC, payload_id DESC) = 1
), t AS (
  SELECT series, year, lround AS round, CASE WHEN regexp_full_match(json_extract_string(s, '$.position'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(s, '$.position') AS INTEGER) END AS position,
    json_extract_string(s, '$.Constructor.name') AS constructor,
    TRY_CAST(json_extract_string(s, '$.points') AS DOUBLE) AS points,
    CASE WHEN regexp_full_match(json_extract_string(s, '$.wins'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(s, '$.wins') AS INTEGER) END AS wins
  FROM w
)
SELECT t.* FROM t JOIN (SELECT series, year, max(round) AS round FROM t GROUP BY ALL) m
USING (series, year, round)
