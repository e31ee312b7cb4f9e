-- uses: availability_typed
-- Null count per typed availability column.
SELECT column_name, failures, failures = 0 AS passed FROM (
  SELECT 'station_id' AS column_name, count(*) FILTER (WHERE station_id IS NULL) AS failures FROM availability_typed
  UNION ALL
  SELECT 'station_name' AS column_name, count(*) FILTER (WHERE station_name IS NULL) AS failures FROM availability_typed
  UNION ALL
  SELECT 'docks_available' AS column_name, count(*) FILTER (WHERE docks_available IS NULL) AS failures FROM availability_typed
  UNION ALL
  SELECT 'bikes_available' AS column_name, count(*) FILTER (WHERE bikes_available IS NULL) AS failures FROM availability_typed
  UNION ALL
  SELECT 'mechanical_bikes' AS column_name, count(*) FILTER (WHERE mechanical_bikes IS NULL) AS failures FROM availability_typed
  UNION ALL
  SELECT 'electric_bikes' AS column_name, count(*) FILTER (WHERE electric_bikes IS NULL) AS failures FROM availability_typed
  UNION ALL
  SELECT 'is_installed' AS column_name, count(*) FILTER (WHERE is_installed IS NULL) AS failures FROM availability_typed
  UNION ALL
  SELECT 'is_renting' AS column_name, count(*) FILTER (WHERE is_renting IS NULL) AS failures FROM availability_typed
  UNION ALL
  SELECT 'is_returning' AS column_name, count(*) FILTER (WHERE is_returning IS NULL) AS failures FROM availability_typed
  UNION ALL
  SELECT 'updated_at' AS column_name, count(*) FILTER (WHERE updated_at IS NULL) AS failures FROM availability_typed
  UNION ALL
  SELECT 'latitude' AS column_name, count(*) FILTER (WHERE latitude IS NULL) AS failures FROM availability_typed
  UNION ALL
  SELECT 'longitude' AS column_name, count(*) FILTER (WHERE longitude IS NULL) AS failures FROM availability_typed
  UNION ALL
  SELECT 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS failures FROM availability_typed
)
