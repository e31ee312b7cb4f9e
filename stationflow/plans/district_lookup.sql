-- Latest district per station code over all availability records, by load time.
SELECT stationcode AS station_id, nom_arrondissement_communes AS city_district
FROM avail_records
QUALIFY row_number() OVER (PARTITION BY stationcode ORDER BY loaded_at DESC, source_file DESC, pos ASC, nom_arrondissement_communes ASC NULLS LAST) = 1
