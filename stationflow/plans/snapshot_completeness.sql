-- uses: stg_availability
-- Per run: stations reporting, known so far, new and missing.
WITH runs AS (SELECT DISTINCT ingested_at FROM stg_availability),
first_seen AS (SELECT station_id, min(ingested_at) AS f FROM stg_availability GROUP BY station_id),
counts AS (
  SELECT r.ingested_at,
         (SELECT count(DISTINCT station_id) FROM stg_availability a WHERE a.ingested_at = r.ingested_at) AS stations_reporting,
         (SELECT count(*) FROM first_seen WHERE f <= r.ingested_at) AS known_stations,
         (SELECT count(*) FROM first_seen WHERE f = r.ingested_at) AS new_stations
  FROM runs r
)
SELECT ingested_at, stations_reporting, known_stations, new_stations, known_stations - stations_reporting AS missing_stations
FROM counts
