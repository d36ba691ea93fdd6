-- Per series and class: support, precision, recall, F1 and accuracy of grid-based stand-in predictions.
WITH l AS (
  SELECT series, CASE WHEN position <= 3 THEN 1 ELSE 0 END AS label,
    CASE WHEN grid BETWEEN 1 AND 3 THEN 1 ELSE 0 END AS predicted
  FROM (SELECT DISTINCT * FROM race_results
        WHERE position IS NOT NULL AND grid IS NOT NULL AND driver IS NOT NULL)
), c AS (SELECT DISTINCT series, unnest([0, 1]) AS class FROM l),
m AS (
  SELECT c.series, c.class,
    count(*) FILTER (WHERE l.label = c.class) AS support,
    count(*) FILTER (WHERE l.predicted = c.class) AS pred,
    count(*) FILTER (WHERE l.predicted = c.class AND l.label = c.class) AS tp
  FROM c JOIN l USING (series) GROUP BY ALL
), a AS (SELECT series, avg(CASE WHEN label = predicted THEN 1.0 ELSE 0.0 END) AS accuracy FROM l GROUP BY ALL),
pr AS (
  SELECT *, CASE WHEN pred = 0 THEN 0.0 ELSE tp / pred END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM m
)
SELECT series, class::INT AS class, support, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  accuracy
FROM pr JOIN a USING (series)
