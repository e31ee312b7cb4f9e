-- Landed documents as raw rows: feed, file, load time, envelope time and total, record count.
SELECT CASE WHEN starts_with(source_file, 'raw/availability/') THEN 'availability' ELSE 'stations' END AS feed,
       source_file, timezone('UTC', loaded_at) AS ingested_at,
       json_extract_string(doc, '$.ingested_at') AS envelope_ingested_at,
       TRY_CAST(json_extract_string(doc, '$.total') AS BIGINT) AS total,
       CAST(CASE WHEN json_type(doc, '$.records') = 'ARRAY' THEN json_array_length(doc, '$.records') ELSE 0 END AS BIGINT) AS record_count
FROM (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM landed_files)
WHERE starts_with(source_file, 'raw/availability/') OR starts_with(source_file, 'raw/stations/')
