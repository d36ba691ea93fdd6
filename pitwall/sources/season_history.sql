-- Stored results of seasons 2020 to 2026, unchanged.
SELECT * FROM race_results WHERE year BETWEEN 2020 AND 2026
