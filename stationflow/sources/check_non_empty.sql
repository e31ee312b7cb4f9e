-- Per landed file, whether its current version holds records.
WITH docs AS (
  SELECT source_file, loaded_at,
         CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON), '$.records') = 'ARRAY'
              THEN CAST(json_array_length(CAST(body AS JSON), '$.records') AS BIGINT) ELSE 0 END AS record_count
  FROM landed_files
)
SELECT source_file, record_count, record_count > 0 AS passed FROM docs
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY loaded_at DESC, record_count DESC) = 1
