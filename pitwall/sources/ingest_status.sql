-- Outcome per distinct landed payload: ok, empty or failed.
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM feed_payloads ORDER BY payload_id), t AS (
  SELECT *,
    CASE WHEN source = 'timing_api' AND endpoint = 'drivers' THEN '$'
         WHEN source <> 'results_api' THEN NULL
         WHEN endpoint IN ('schedule', 'results', 'qualifying') THEN '$.MRData.RaceTable.Races'
         WHEN endpoint IN ('driverStandings', 'constructorStandings')
           THEN '$.MRData.StandingsTable.StandingsLists'
         WHEN endpoint = 'drivers' THEN '$.MRData.DriverTable.Drivers' END AS path
  FROM p
), l AS (
  SELECT *, CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) AND path IS NOT NULL
                   AND json_type(json_extract(body, path)) = 'ARRAY'
                 THEN json_array_length(json_extract(body, path)) END AS n
  FROM t
)
SELECT payload_id, source, endpoint, series, year, round, fetched_at, http_status,
  CASE WHEN n IS NULL THEN 'failed' WHEN n = 0 THEN 'empty' ELSE 'ok' END AS outcome
FROM l
