-- uses: stations_typed, stg_stations
-- Repeated station codes in the raw records and the dimension.
SELECT model, column_name, failures, failures = 0 AS passed FROM (
  SELECT 'stations_typed' AS model, 'station_id' AS column_name, (SELECT count(*) FROM (SELECT station_id FROM stations_typed WHERE station_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'stg_stations', 'station_id', (SELECT count(*) FROM (SELECT station_id FROM stg_stations WHERE station_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
)
