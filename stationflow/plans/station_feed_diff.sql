-- uses: stations_typed
-- Per station-feed version: stations added, removed and changed.
WITH versions AS (
  SELECT ingested_at, row_number() OVER (ORDER BY ingested_at) AS v FROM (SELECT DISTINCT ingested_at FROM stations_typed WHERE ingested_at IS NOT NULL)
), m AS (
  SELECT v.v, t.station_id, t.station_name, t.capacity, t.longitude, t.latitude
  FROM stations_typed t JOIN versions v USING (ingested_at)
  WHERE t.station_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.ingested_at, t.station_id ORDER BY t.loaded_at DESC, t.source_file DESC, t.pos ASC,
                             t.station_name ASC NULLS LAST, t.capacity DESC NULLS LAST, t.latitude DESC NULLS LAST, t.longitude DESC NULLS LAST) = 1
)
SELECT ver.ingested_at AS version_at,
       (SELECT count(*) FROM m WHERE m.v = ver.v) AS stations,
       (SELECT count(*) FROM m WHERE m.v = ver.v AND m.station_id NOT IN (SELECT p.station_id FROM m p WHERE p.v = ver.v - 1)) AS added,
       (SELECT count(*) FROM m p WHERE p.v = ver.v - 1 AND p.station_id NOT IN (SELECT c.station_id FROM m c WHERE c.v = ver.v)) AS removed,
       (SELECT count(*) FROM m c JOIN m p ON c.station_id = p.station_id AND p.v = c.v - 1
        WHERE c.v = ver.v AND (c.station_name IS DISTINCT FROM p.station_name OR c.capacity IS DISTINCT FROM p.capacity
                               OR c.longitude IS DISTINCT FROM p.longitude OR c.latitude IS DISTINCT FROM p.latitude)) AS changed
FROM versions ver
