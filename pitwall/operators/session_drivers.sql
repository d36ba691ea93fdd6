-- Drivers present in each session's lap data, unfiltered.
SELECT DISTINCT series, year, round, session_type, driver FROM laps
