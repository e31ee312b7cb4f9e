-- Every station record typed, before any filter.
SELECT source_file, timezone('UTC', loaded_at) AS loaded_at, pos, stationcode AS station_id, name AS station_name,
       capacity, coordonnees_geo.lat AS latitude, coordonnees_geo.lon AS longitude,
       timezone('UTC', TRY_CAST(ingested_at AS TIMESTAMPTZ)) AS ingested_at
FROM station_records
