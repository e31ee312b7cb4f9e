-- Every availability record typed, before any filter.
SELECT source_file, pos, stationcode AS station_id, name AS station_name,
       numdocksavailable AS docks_available, numbikesavailable AS bikes_available,
       mechanical AS mechanical_bikes, ebike AS electric_bikes,
       is_installed = 'OUI' AS is_installed, is_renting = 'OUI' AS is_renting, is_returning = 'OUI' AS is_returning,
       timezone('UTC', TRY_CAST(duedate AS TIMESTAMPTZ)) AS updated_at,
       coordonnees_geo.lat AS latitude, coordonnees_geo.lon AS longitude,
       timezone('UTC', TRY_CAST(ingested_at AS TIMESTAMPTZ)) AS ingested_at
FROM avail_records
