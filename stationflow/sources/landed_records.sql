-- Every element of every landed document's records array, with its file context.
WITH docs AS (
  SELECT source_file, loaded_at, body,
         CASE WHEN starts_with(source_file, 'raw/availability/') THEN 'availability'
              WHEN starts_with(source_file, 'raw/stations/') THEN 'stations' ELSE 'unknown' END AS feed,
         CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
  FROM landed_files
)
SELECT feed, source_file, timezone('UTC', loaded_at) AS loaded_at,
       json_extract_string(doc, '$.ingested_at') AS envelope_ingested_at,
       CAST(i AS INTEGER) AS pos, json_extract(doc, '$.records[' || i || ']') AS rec
FROM docs, unnest(range(CAST(CASE WHEN json_type(doc, '$.records') = 'ARRAY' THEN json_array_length(doc, '$.records') ELSE 0 END AS BIGINT))) AS t(i)
