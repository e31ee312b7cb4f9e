-- uses: landed_records
-- Station records of landed documents shaped like the stored station table.
SELECT envelope_ingested_at AS ingested_at, source_file, loaded_at, pos,
       json_extract_string(rec, '$.stationcode') AS stationcode,
       json_extract_string(rec, '$.name') AS name,
       CAST(round(TRY_CAST(json_extract_string(rec, '$.capacity') AS DECIMAL(38,9))) AS BIGINT) AS capacity,
       json_extract_string(rec, '$.station_opening_hours') AS station_opening_hours,
       {'lon': TRY_CAST(json_extract_string(rec, '$.coordonnees_geo.lon') AS DOUBLE), 'lat': TRY_CAST(json_extract_string(rec, '$.coordonnees_geo.lat') AS DOUBLE)} AS coordonnees_geo
FROM landed_records WHERE feed = 'stations'
