-- uses: time_parts
-- Time parts in range and flags in OUI or NON.
SELECT model, column_name, failures, failures = 0 AS passed FROM (
  SELECT 'time_parts' AS model, 'day_of_week' AS column_name, count(DISTINCT day_of_week) FILTER (WHERE day_of_week IS NOT NULL AND day_of_week NOT IN (0,1,2,3,4,5,6)) AS failures FROM time_parts
  UNION ALL
  SELECT 'time_parts', 'hour_of_day', count(DISTINCT hour_of_day) FILTER (WHERE hour_of_day IS NOT NULL AND hour_of_day NOT IN (0,1,2,3,4,5,6,7,8,9,10,11,12,13,14,15,16,17,18,19,20,21,22,23)) FROM time_parts
  UNION ALL
  SELECT 'avail_records', 'is_installed', count(DISTINCT is_installed) FILTER (WHERE is_installed IS NOT NULL AND is_installed NOT IN ('OUI', 'NON')) FROM avail_records
  UNION ALL
  SELECT 'avail_records', 'is_renting', count(DISTINCT is_renting) FILTER (WHERE is_renting IS NOT NULL AND is_renting NOT IN ('OUI', 'NON')) FROM avail_records
  UNION ALL
  SELECT 'avail_records', 'is_returning', count(DISTINCT is_returning) FILTER (WHERE is_returning IS NOT NULL AND is_returning NOT IN ('OUI', 'NON')) FROM avail_records
)
