-- uses: landed_records
-- Availability records of the landed documents in the declared schema.
SELECT source_file, pos,
       json_extract_string(rec, '$.stationcode') AS stationcode,
       json_extract_string(rec, '$.name') AS name,
       json_extract_string(rec, '$.is_installed') AS is_installed,
       CAST(round(TRY_CAST(json_extract_string(rec, '$.capacity') AS DECIMAL(38,9))) AS BIGINT) AS capacity,
       CAST(round(TRY_CAST(json_extract_string(rec, '$.numdocksavailable') AS DECIMAL(38,9))) AS BIGINT) AS numdocksavailable,
       CAST(round(TRY_CAST(json_extract_string(rec, '$.numbikesavailable') AS DECIMAL(38,9))) AS BIGINT) AS numbikesavailable,
       CAST(round(TRY_CAST(json_extract_string(rec, '$.mechanical') AS DECIMAL(38,9))) AS BIGINT) AS mechanical,
       CAST(round(TRY_CAST(json_extract_string(rec, '$.ebike') AS DECIMAL(38,9))) AS BIGINT) AS ebike,
       json_extract_string(rec, '$.is_renting') AS is_renting,
       json_extract_string(rec, '$.is_returning') AS is_returning,
       json_extract_string(rec, '$.duedate') AS duedate,
       TRY_CAST(json_extract_string(rec, '$.coordonnees_geo.lon') AS DOUBLE) AS lon,
       TRY_CAST(json_extract_string(rec, '$.coordonnees_geo.lat') AS DOUBLE) AS lat,
       json_extract_string(rec, '$.nom_arrondissement_communes') AS nom_arrondissement_communes,
       json_extract_string(rec, '$.code_insee_commune') AS code_insee_commune,
       json_extract_string(rec, '$.station_opening_hours') AS station_opening_hours
FROM landed_records WHERE feed = 'availability'
