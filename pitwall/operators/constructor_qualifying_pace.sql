-- Team mean gap per session, averaged over the team's previous five driver rows.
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
)
SELECT series, year, round, driver, constructor, team_gap,
  avg(team_gap) OVER (PARTITION BY series, constructor ORDER BY year, round, driver COLLATE "C"
                      ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS pace_score
FROM tg
