-- Per series: pole and top-three hit rates of form-based stand-in scores.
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
), f AS (
  SELECT series, year, round, driver, position,
    avg(position) OVER w AS avg_pos,
    stddev_samp(position) OVER w AS pos_std
  FROM p
  WINDOW w AS (PARTITION BY series, driver ORDER BY year, round, position
               ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY series, year, round
                               ORDER BY -coalesce(avg_pos, 99.0) DESC, driver COLLATE "C") AS rk
  FROM f
), s AS (
  SELECT series, year, round,
    max(CASE WHEN rk = 1 AND position = 1 THEN 1 ELSE 0 END) AS pole,
    count(*) FILTER (WHERE rk <= 3 AND position <= 3) AS top3
  FROM r GROUP BY ALL
)
SELECT series, count(*) AS sessions, avg(pole)::DOUBLE AS pole_accuracy,
  avg(CASE WHEN top3 >= 2 THEN 1 ELSE 0 END)::DOUBLE AS top3_accuracy
FROM s GROUP BY ALL
