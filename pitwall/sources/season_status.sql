-- Per series and year 2020 to 2026: stored rows, highest stored round, last good results fetch.
WITH s AS (SELECT series FROM race_results UNION SELECT series FROM feed_payloads),
y AS (SELECT series, unnest(range(2020, 2027)) AS year FROM s),
st AS (SELECT series, year, count(*) AS n, max(round) AS r FROM race_results GROUP BY ALL),
f AS (SELECT series, year, max(fetched_at) AS t FROM feed_payloads
      WHERE source = 'results_api' AND endpoint = 'results' AND http_status = 200 GROUP BY ALL)
SELECT y.series, y.year::INT AS year, coalesce(st.n, 0) AS rows_stored, coalesce(st.r, 0) AS rounds_stored,
  f.t AS last_fetched_at
FROM y LEFT JOIN st USING (series, year) LEFT JOIN f USING (series, year)
