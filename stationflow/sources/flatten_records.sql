-- uses: landed_records
-- One row per record of every landed document.
SELECT source_file, loaded_at, envelope_ingested_at, pos, json_extract_string(rec, '$.stationcode') AS stationcode
FROM landed_records
