-- Race classification per event as stored.
SELECT series, year, round, gp_name, driver, constructor AS team_name, position, points,
  grid AS grid_position, status
FROM (SELECT DISTINCT * FROM race_results)
