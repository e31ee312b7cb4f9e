-- uses: stations_typed
-- Per station, each change of declared capacity between consecutive station-feed versions.
WITH m AS (
  SELECT station_id, ingested_at, capacity FROM stations_typed
  WHERE station_id IS NOT NULL AND ingested_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ingested_at, station_id ORDER BY loaded_at DESC, source_file DESC, pos ASC,
                             station_name ASC NULLS LAST, capacity DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
), s AS (
  SELECT station_id, ingested_at, capacity,
         lag(ingested_at) OVER (PARTITION BY station_id ORDER BY ingested_at) AS previous_at,
         lag(capacity) OVER (PARTITION BY station_id ORDER BY ingested_at) AS previous_capacity
  FROM m
)
SELECT station_id, previous_at, ingested_at AS changed_at, previous_capacity, capacity,
       capacity - previous_capacity AS capacity_delta
FROM s WHERE previous_at IS NOT NULL AND capacity IS DISTINCT FROM previous_capacity
