-- Qualifying segment times in seconds and the best lap.
WITH q AS (SELECT DISTINCT * FROM qualifying_results WHERE position IS NOT NULL),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(q1, '[0-9]+:([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           THEN split_part(q1, ':', 1)::INT * 60 + split_part(q1, ':', 2)::DOUBLE
         WHEN regexp_full_match(q1, '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN q1::DOUBLE END AS q1_s,
    CASE WHEN regexp_full_match(q2, '[0-9]+:([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           THEN split_part(q2, ':', 1)::INT * 60 + split_part(q2, ':', 2)::DOUBLE
         WHEN regexp_full_match(q2, '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN q2::DOUBLE END AS q2_s,
    CASE WHEN regexp_full_match(q3, '[0-9]+:([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           THEN split_part(q3, ':', 1)::INT * 60 + split_part(q3, ':', 2)::DOUBLE
         WHEN regexp_full_match(q3, '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN q3::DOUBLE END AS q3_s
  FROM q
)
SELECT series, year, round, driver, constructor, position, q1_s, q2_s, q3_s,
       least(q1_s, q2_s, q3_s) AS best_s
FROM t
