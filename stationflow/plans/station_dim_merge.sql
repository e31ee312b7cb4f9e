-- Latest valid version of each station with the load time of that row.
SELECT station_id, station_name, capacity, latitude, longitude, ingested_at, loaded_at AS last_loaded_at
FROM (
  SELECT stationcode AS station_id, name AS station_name, capacity,
         coordonnees_geo.lat AS latitude, coordonnees_geo.lon AS longitude,
         timezone('UTC', TRY_CAST(ingested_at AS TIMESTAMPTZ)) AS ingested_at,
         timezone('UTC', loaded_at) AS loaded_at, source_file, pos
  FROM station_records
  WHERE stationcode IS NOT NULL AND capacity > 0
) t
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ingested_at DESC, loaded_at DESC, source_file DESC, pos ASC,
                                    station_name ASC NULLS LAST, capacity DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
