-- Era weight per stored race.
SELECT DISTINCT series, year, round,
  CASE year WHEN 2022 THEN 0.6 WHEN 2023 THEN 0.7 WHEN 2024 THEN 0.85 WHEN 2025 THEN 1.0
            WHEN 2026 THEN 3.0 ELSE 1.0 END::DOUBLE AS era_weight
FROM race_results
