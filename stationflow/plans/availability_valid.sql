-- uses: availability_typed
-- Typed availability records with a station code and a bike count.
SELECT * FROM availability_typed WHERE station_id IS NOT NULL AND bikes_available IS NOT NULL
