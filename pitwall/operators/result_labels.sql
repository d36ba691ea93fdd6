-- Race results with labels: distinct rows with position, grid and driver present.
WITH l AS (
  SELECT DISTINCT * FROM race_results
  WHERE position IS NOT NULL AND grid IS NOT NULL AND driver IS NOT NULL
)
SELECT series, year, round, circuit, driver, constructor, grid, position, status,
       CASE WHEN position = 1 THEN 1 ELSE 0 END AS won,
       CASE WHEN position <= 3 THEN 1 ELSE 0 END AS podium,
       CASE WHEN position BETWEEN 1 AND 10
            THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][position] ELSE 0 END::DOUBLE AS points_scored,
       grid * grid AS grid_squared,
       grid - position AS positions_gained,
       CASE WHEN coalesce(contains(status, 'Finished') OR contains(status, 'Lap'), false)
            THEN 0 ELSE 1 END AS dnf
FROM l
