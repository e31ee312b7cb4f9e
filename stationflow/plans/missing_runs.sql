-- Hours between the first and last run with no run.
WITH runs AS (
  SELECT DISTINCT date_trunc('hour', timezone('UTC', TRY_CAST(ingested_at AS TIMESTAMPTZ))) AS h FROM avail_records
  WHERE TRY_CAST(ingested_at AS TIMESTAMPTZ) IS NOT NULL
)
SELECT g.hour_start FROM (
  SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS hour_start FROM runs
) g WHERE g.hour_start NOT IN (SELECT h FROM runs)
