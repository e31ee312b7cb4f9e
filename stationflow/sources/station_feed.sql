-- uses: landed_records
-- Station records of the landed documents in the declared schema.
SELECT source_file, loaded_at, envelope_ingested_at, pos,
       json_extract_string(rec, '$.stationcode') AS stationcode,
       json_extract_string(rec, '$.name') AS name,
       CAST(round(TRY_CAST(json_extract_string(rec, '$.capacity') AS DECIMAL(38,9))) AS BIGINT) AS capacity,
       TRY_CAST(json_extract_string(rec, '$.coordonnees_geo.lon') AS DOUBLE) AS lon,
       TRY_CAST(json_extract_string(rec, '$.coordonnees_geo.lat') AS DOUBLE) AS lat,
       json_extract_string(rec, '$.station_opening_hours') AS station_opening_hours
FROM landed_records WHERE feed = 'stations'
