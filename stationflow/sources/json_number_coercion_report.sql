-- uses: landed_records
-- How numeric fields arrive: integers, floats, text, nulls or missing.
WITH f AS (
  SELECT feed, unnest(CASE WHEN feed = 'availability' THEN ['capacity', 'numdocksavailable', 'numbikesavailable', 'mechanical', 'ebike']
                           ELSE ['capacity'] END) AS field, rec
  FROM landed_records WHERE feed IN ('availability', 'stations')
), v AS (
  SELECT feed, field, json_type(rec, '$.' || field) AS t, json_extract(rec, '$.' || field) AS j FROM f
), k AS (
  SELECT feed, field,
         CASE WHEN t IS NULL THEN 'missing'
              WHEN t = 'NULL' THEN 'nulls'
              WHEN t IN ('BIGINT', 'UBIGINT') THEN 'integers'
              WHEN t = 'DOUBLE' AND CAST(CAST(j AS VARCHAR) AS DOUBLE) = floor(CAST(CAST(j AS VARCHAR) AS DOUBLE)) THEN 'integral_floats'
              WHEN t = 'DOUBLE' THEN 'fractional'
              WHEN t = 'VARCHAR' AND regexp_matches(CAST(j ->> '$' AS VARCHAR), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN 'numeric_text'
              WHEN t = 'VARCHAR' THEN 'other_text' END AS kind
  FROM v
)
SELECT feed, field,
       count(*) FILTER (WHERE kind = 'integers') AS integers,
       count(*) FILTER (WHERE kind = 'integral_floats') AS integral_floats,
       count(*) FILTER (WHERE kind = 'fractional') AS fractional,
       count(*) FILTER (WHERE kind = 'numeric_text') AS numeric_text,
       count(*) FILTER (WHERE kind = 'other_text') AS other_text,
       count(*) FILTER (WHERE kind = 'nulls') AS nulls,
       count(*) FILTER (WHERE kind = 'missing') AS missing
FROM k GROUP BY feed, field
