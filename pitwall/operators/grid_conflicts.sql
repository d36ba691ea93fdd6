-- Grid slots held by two or more entrants of one race.
SELECT series, year, round, grid, count(*) AS entrants,
  coalesce(list_sort(list(driver COLLATE "C") FILTER (WHERE driver IS NOT NULL)), []) AS drivers
FROM (SELECT DISTINCT * FROM race_results) WHERE grid IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
