-- Circuit type per race from the fixed circuit list, exact name match.
SELECT r.series, r.year, r.round, r.circuit,
  coalesce(c.layout_class, 'unknown') AS circuit_type,
  CASE coalesce(c.layout_class, 'unknown') WHEN 'high_downforce' THEN 0 WHEN 'power' THEN 1
       WHEN 'street' THEN 2 WHEN 'technical' THEN 3 ELSE 4 END AS circuit_type_code
FROM race_calendar r LEFT JOIN circuits c ON r.circuit = c.circuit_name
