-- Midfield stand-in for qualifying pace, per roster team.
WITH q AS (SELECT DISTINCT * FROM qualifying_results WHERE position IS NOT NULL),
t AS (
  SELECT *,
    least(
      CASE WHEN regexp_full_match(q1, '[0-9]+:([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN split_part(q1, ':', 1)::INT * 60 + split_part(q1, ':', 2)::DOUBLE
           WHEN regexp_full_match(q1, '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN q1::DOUBLE END,
      CASE WHEN regexp_full_match(q2, '[0-9]+:([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN split_part(q2, ':', 1)::INT * 60 + split_part(q2, ':', 2)::DOUBLE
           WHEN regexp_full_match(q2, '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN q2::DOUBLE END,
      CASE WHEN regexp_full_match(q3, '[0-9]+:([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN split_part(q3, ':', 1)::INT * 60 + split_part(q3, ':', 2)::DOUBLE
           WHEN regexp_full_match(q3, '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN q3::DOUBLE END
    ) AS best_s
  FROM q WHERE driver IS NOT NULL
), g AS (
  SELECT *, min(best_s) OVER (PARTITION BY series, year, round) AS pole_s FROM t
), p AS (
  SELECT *, coalesce((best_s - pole_s) / pole_s * 100, 0) AS gap_pct FROM g
), tg AS (
  SELECT *, avg(gap_pct) OVER (PARTITION BY series, constructor, year, round) AS team_gap FROM p
), qf AS (
  SELECT tg.series,
    avg(position) OVER (PARTITION BY series, driver ORDER BY year, round, position
                        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS driver_5race_avg_quali_pos,
    stddev_samp(position) OVER (PARTITION BY series, driver ORDER BY year, round, position
                                ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS driver_quali_pos_std,
    avg(team_gap) OVER (PARTITION BY series, constructor ORDER BY year, round, driver COLLATE "C"
                        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS constructor_quali_pace_score,
    CASE coalesce(c.layout_class, 'unknown') WHEN 'high_downforce' THEN 0 WHEN 'power' THEN 1
         WHEN 'street' THEN 2 WHEN 'technical' THEN 3 ELSE 4 END AS circuit_type_code,
    0 AS is_wet, round, year, position, driver, constructor, circuit
  FROM tg LEFT JOIN circuits c ON tg.circuit = c.circuit_name
), teams AS (
  SELECT series, team, bool_or(is_new_team) AS is_new FROM roster GROUP BY ALL
), hist_races AS (
  SELECT series, constructor AS team, count(DISTINCT (year, round)) AS races FROM qf GROUP BY ALL
), tr AS (
  SELECT t.series, t.team, coalesce(h.races, 0) AS races,
    t.is_new OR coalesce(h.races, 0) < 3 AS uses_fallback
  FROM teams t LEFT JOIN hist_races h USING (series, team)
), tm AS (
  SELECT series, constructor, avg(constructor_quali_pace_score) AS pace FROM qf GROUP BY ALL
), mid AS (
  SELECT series, count(*) AS teams,
    CASE WHEN count(*) >= 6 THEN max(pace) FILTER (WHERE rk = 6) ELSE avg(pace) END AS midfield_pace
  FROM (SELECT *, row_number() OVER (PARTITION BY series ORDER BY pace ASC NULLS LAST, constructor) AS rk FROM tm)
  GROUP BY ALL
), fbq AS (
  SELECT tr.*, CASE WHEN mid.teams IS NULL THEN 1.5 ELSE mid.midfield_pace END AS midfield_pace
  FROM tr LEFT JOIN mid USING (series)
)
SELECT series, team, races, uses_fallback, midfield_pace FROM fbq
