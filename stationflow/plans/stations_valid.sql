-- uses: stations_typed
-- Station records with a code and a strictly positive capacity.
SELECT * FROM stations_typed WHERE station_id IS NOT NULL AND capacity > 0
