-- Midfield stand-in for race team features, per roster team.
WITH l AS (
  SELECT DISTINCT * FROM race_results
  WHERE position IS NOT NULL AND grid IS NOT NULL AND driver IS NOT NULL
), s AS (
  SELECT *, CASE WHEN position BETWEEN 1 AND 10
                 THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][position] ELSE 0 END::DOUBLE AS pts,
         CASE WHEN position = 1 THEN 1 ELSE 0 END AS won,
         CASE WHEN position <= 3 THEN 1 ELSE 0 END AS podium,
         CASE WHEN coalesce(contains(status, 'Finished') OR contains(status, 'Lap'), false)
              THEN 0 ELSE 1 END AS dnf
  FROM l
), rf AS (
  SELECT s.series, grid, grid * grid AS grid_squared,
    avg(pts) OVER (PARTITION BY series, driver ORDER BY year, round, position
                   ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS driver_rolling_points,
    avg(won) OVER (PARTITION BY series, driver ORDER BY year, round, position
                   ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS driver_rolling_wins,
    avg(podium) OVER (PARTITION BY series, driver ORDER BY year, round, position
                      ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS driver_rolling_podiums,
    avg(position) OVER (PARTITION BY series, driver, circuit) AS driver_circuit_avg_pos,
    avg(pts) OVER (PARTITION BY series, constructor, year, round) AS constructor_avg_points,
    avg(dnf) OVER (PARTITION BY series, constructor ORDER BY driver COLLATE "C", year, round, position
                   ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS constructor_dnf_rate,
    CASE coalesce(c.layout_class, 'unknown') WHEN 'high_downforce' THEN 0 WHEN 'power' THEN 1
         WHEN 'street' THEN 2 WHEN 'technical' THEN 3 ELSE 4 END AS circuit_type_code,
    round, year, won, podium, position, driver, constructor, circuit
  FROM s LEFT JOIN circuits c ON s.circuit = c.circuit_name
), teams AS (
  SELECT series, team, bool_or(is_new_team) AS is_new FROM roster GROUP BY ALL
), hist_races AS (
  SELECT series, constructor AS team, count(DISTINCT (year, round)) AS races FROM rf GROUP BY ALL
), tr AS (
  SELECT t.series, t.team, coalesce(h.races, 0) AS races,
    t.is_new OR coalesce(h.races, 0) < 3 AS uses_fallback
  FROM teams t LEFT JOIN hist_races h USING (series, team)
), tm AS (
  SELECT series, constructor, avg(constructor_avg_points) AS pts, avg(constructor_dnf_rate) AS dnf
  FROM rf GROUP BY ALL
), mid AS (
  SELECT series,
    CASE WHEN count(*) >= 6 THEN max(pts) FILTER (WHERE rk = 6) ELSE avg(pts) END AS midfield_avg_points,
    median(dnf) AS midfield_dnf_rate
  FROM (SELECT *, row_number() OVER (PARTITION BY series ORDER BY pts DESC NULLS LAST, constructor) AS rk FROM tm)
  GROUP BY ALL
), fbr AS (
  SELECT tr.*, coalesce(mid.midfield_avg_points, 0.0) AS midfield_avg_points,
    coalesce(mid.midfield_dnf_rate, 0.10) AS midfield_dnf_rate
  FROM tr LEFT JOIN mid USING (series)
)
SELECT series, team, races, uses_fallback, midfield_avg_points, midfield_dnf_rate FROM fbr
