-- One landed document per daily station file: the day's latest run.
WITH runs AS (
  SELECT source_file, ingested_at, count(*) AS total FROM (
    SELECT DISTINCT * FROM station_records
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file, ingested_at)
  ) GROUP BY source_file, ingested_at
)
SELECT source_file AS path, ingested_at, total FROM runs
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY TRY_CAST(ingested_at AS TIMESTAMPTZ) DESC NULLS LAST, ingested_at DESC) = 1
