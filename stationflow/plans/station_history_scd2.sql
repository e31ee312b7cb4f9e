-- uses: stations_typed
-- Validity periods of station attributes.
WITH v AS (
  SELECT station_id, station_name, capacity, latitude, longitude, ingested_at FROM stations_typed
  WHERE station_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, ingested_at ORDER BY loaded_at DESC, source_file DESC, pos ASC,
                                                           station_name ASC NULLS LAST, capacity DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
), m AS (
  SELECT *, CASE WHEN lag(ingested_at) OVER w IS NULL
                   OR lag(station_name) OVER w IS DISTINCT FROM station_name
                   OR lag(capacity) OVER w IS DISTINCT FROM capacity
                   OR lag(latitude) OVER w IS DISTINCT FROM latitude
                   OR lag(longitude) OVER w IS DISTINCT FROM longitude THEN 1 ELSE 0 END AS start
  FROM v WINDOW w AS (PARTITION BY station_id ORDER BY ingested_at)
), p AS (
  SELECT *, sum(start) OVER (PARTITION BY station_id ORDER BY ingested_at) AS grp FROM m
), periods AS (
  SELECT station_id, grp, arg_min({'v': station_name}, ingested_at).v AS station_name, arg_min({'v': capacity}, ingested_at).v AS capacity,
         arg_min({'v': latitude}, ingested_at).v AS latitude, arg_min({'v': longitude}, ingested_at).v AS longitude, min(ingested_at) AS valid_from
  FROM p GROUP BY station_id, grp
)
SELECT station_id, station_name, capacity, latitude, longitude, valid_from,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) IS NULL AS is_current
FROM periods
