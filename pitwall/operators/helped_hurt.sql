-- Factors that helped and hurt each entrant, from the top six stand-in attributions.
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
), nr AS (
  SELECT *, row_number() OVER (PARTITION BY series, year ORDER BY round) AS idx,
    count(*) FILTER (WHERE race_date <= DATE '2026-08-31') OVER (PARTITION BY series, year) AS done,
    count(*) OVER (PARTITION BY series, year) AS total
  FROM race_calendar WHERE year = 2026
), tgt AS (
  SELECT nr.series, nr.round AS t_round, nr.year AS t_year,
    CASE coalesce(c.layout_class, 'unknown') WHEN 'high_downforce' THEN 0 WHEN 'power' THEN 1
         WHEN 'street' THEN 2 WHEN 'technical' THEN 3 ELSE 4 END AS t_code
  FROM nr LEFT JOIN circuits c ON nr.circuit = c.circuit_name
  WHERE idx = least(done + 1, total)
), s26 AS (SELECT * FROM driver_standings WHERE year = 2026),
latest26 AS (
  SELECT s26.* FROM s26 JOIN (SELECT series, year, max(round) AS round FROM s26 GROUP BY ALL) m
  USING (series, year, round)
), pts AS (SELECT series, driver, max(points) AS pts FROM latest26 WHERE driver IS NOT NULL GROUP BY ALL),
slots AS (
  SELECT r.series, r.code,
    row_number() OVER (PARTITION BY r.series ORDER BY coalesce(pts.pts, 0.0) DESC, r.roster_order,
                       r.code COLLATE "C") AS grid
  FROM roster r LEFT JOIN pts ON pts.series = r.series AND pts.driver = r.code
), base AS (
  SELECT series, driver,
    arg_max(struct_pack(driver_rolling_points, driver_rolling_wins, driver_rolling_podiums,
                        driver_circuit_avg_pos, constructor_avg_points, constructor_dnf_rate),
            (year, round, position)) AS b
  FROM rf GROUP BY ALL
), ent AS (
  SELECT r.series, r.code AS driver, r.team, s.grid, s.grid * s.grid AS grid_squared,
    CASE WHEN b.b IS NULL THEN 0.0 ELSE b.b.driver_rolling_points END AS driver_rolling_points,
    CASE WHEN b.b IS NULL THEN 0.0 ELSE b.b.driver_rolling_wins END AS driver_rolling_wins,
    CASE WHEN b.b IS NULL THEN 0.0 ELSE b.b.driver_rolling_podiums END AS driver_rolling_podiums,
    CASE WHEN b.b IS NULL THEN 0.0 ELSE b.b.driver_circuit_avg_pos END AS driver_circuit_avg_pos,
    CASE WHEN f.uses_fallback THEN f.midfield_avg_points
         WHEN b.b IS NULL THEN 0.0 ELSE b.b.constructor_avg_points END AS constructor_avg_points,
    CASE WHEN f.uses_fallback THEN f.midfield_dnf_rate
         WHEN b.b IS NULL THEN 0.0 ELSE b.b.constructor_dnf_rate END AS constructor_dnf_rate,
    t.t_code AS circuit_type_code, t.t_round AS round, t.t_year AS year
  FROM roster r
  LEFT JOIN base b ON b.series = r.series AND b.driver = r.code
  LEFT JOIN slots s ON s.series = r.series AND s.code = r.code
  LEFT JOIN tgt t ON t.series = r.series
  LEFT JOIN fbr f ON f.series = r.series AND f.team = r.team
), mean AS (SELECT series, avg(grid::DOUBLE) AS m_grid, avg(grid_squared::DOUBLE) AS m_grid_squared, avg(driver_rolling_points::DOUBLE) AS m_driver_rolling_points, avg(driver_rolling_wins::DOUBLE) AS m_driver_rolling_wins, avg(driver_rolling_podiums::DOUBLE) AS m_driver_rolling_podiums, avg(driver_circuit_avg_pos::DOUBLE) AS m_driver_circuit_avg_pos, avg(constructor_avg_points::DOUBLE) AS m_constructor_avg_points, avg(constructor_dnf_rate::DOUBLE) AS m_constructor_dnf_rate, avg(circuit_type_code::DOUBLE) AS m_circuit_type_code, avg(round::DOUBLE) AS m_round, avg(year::DOUBLE) AS m_year FROM ent GROUP BY ALL),
att AS (
  SELECT e.series, e.driver, v.feature, v.ord, v.value
  FROM ent e JOIN mean m USING (series),
  LATERAL (VALUES
      ('grid', 0, round_even((e.grid::DOUBLE - m.m_grid) * 10000, 0) / 10000),
      ('grid_squared', 1, round_even((e.grid_squared::DOUBLE - m.m_grid_squared) * 10000, 0) / 10000),
      ('driver_rolling_points', 2, round_even((e.driver_rolling_points::DOUBLE - m.m_driver_rolling_points) * 10000, 0) / 10000),
      ('driver_rolling_wins', 3, round_even((e.driver_rolling_wins::DOUBLE - m.m_driver_rolling_wins) * 10000, 0) / 10000),
      ('driver_rolling_podiums', 4, round_even((e.driver_rolling_podiums::DOUBLE - m.m_driver_rolling_podiums) * 10000, 0) / 10000),
      ('driver_circuit_avg_pos', 5, round_even((e.driver_circuit_avg_pos::DOUBLE - m.m_driver_circuit_avg_pos) * 10000, 0) / 10000),
      ('constructor_avg_points', 6, round_even((e.constructor_avg_points::DOUBLE - m.m_constructor_avg_points) * 10000, 0) / 10000),
      ('constructor_dnf_rate', 7, round_even((e.constructor_dnf_rate::DOUBLE - m.m_constructor_dnf_rate) * 10000, 0) / 10000),
      ('circuit_type_code', 8, round_even((e.circuit_type_code::DOUBLE - m.m_circuit_type_code) * 10000, 0) / 10000),
      ('round', 9, round_even((e.round::DOUBLE - m.m_round) * 10000, 0) / 10000),
      ('year', 10, round_even((e.year::DOUBLE - m.m_year) * 10000, 0) / 10000)) v(feature, ord, value)
), top AS (
  SELECT series, driver,
    row_number() OVER (PARTITION BY series, driver ORDER BY abs(value) DESC, ord) AS rank, feature, value
  FROM att
  QUALIFY rank <= 6
), h AS (
  SELECT *, row_number() OVER (PARTITION BY series, driver, sign(value) ORDER BY rank) AS n FROM top
)
SELECT series, driver,
  coalesce(string_agg(CASE WHEN value > 0 AND n <= 3 THEN printf('%s (%+.3f)', feature, value) END, ', ' ORDER BY rank), '') AS helped,
  coalesce(string_agg(CASE WHEN value < 0 AND n <= 2 THEN printf('%s (%+.3f)', feature, value) END, ', ' ORDER BY rank), '') AS hurt
FROM h GROUP BY ALL
