-- Hour- and day-partitioned landing paths of every run instant.
SELECT DISTINCT run_at,
       'raw/availability/' || strftime(run_at, '%Y/%m/%d/%H') || '/availability_' || strftime(run_at, '%Y%m%d_%H%M%S') || '.json' AS hour_path,
       'raw/stations/' || strftime(run_at, '%Y/%m/%d') || '/stations_' || strftime(run_at, '%Y%m%d') || '.json' AS day_path
FROM (SELECT timezone('UTC', TRY_CAST(ingested_at AS TIMESTAMPTZ)) AS run_at FROM avail_records)
WHERE run_at IS NOT NULL
