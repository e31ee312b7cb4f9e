-- Raw files loaded more than once or with identical rows.
WITH a AS (
  SELECT 'availability' AS feed, source_file, count(DISTINCT loaded_at) AS loads, count(DISTINCT ingested_at) AS envelopes,
         count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM avail_records x WHERE x.source_file = r.source_file)) AS distinct_rows
  FROM avail_records r GROUP BY source_file
), s AS (
  SELECT 'stations' AS feed, source_file, count(DISTINCT loaded_at) AS loads, count(DISTINCT ingested_at) AS envelopes,
         count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM station_records x WHERE x.source_file = r.source_file)) AS distinct_rows
  FROM station_records r GROUP BY source_file
)
SELECT * FROM (SELECT * FROM a UNION ALL SELECT * FROM s) WHERE loads > 1 OR distinct_rows < row_count
