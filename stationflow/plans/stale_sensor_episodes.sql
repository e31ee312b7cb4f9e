-- uses: stg_availability
-- Two or more consecutive runs with the same non-null event time.
WITH marked AS (
  SELECT station_id, ingested_at, updated_at,
         CASE WHEN updated_at IS NOT NULL AND lag(updated_at) OVER w IS NOT DISTINCT FROM updated_at THEN 0 ELSE 1 END AS start
  FROM stg_availability WINDOW w AS (PARTITION BY station_id ORDER BY ingested_at)
), grouped AS (
  SELECT *, sum(start) OVER (PARTITION BY station_id ORDER BY ingested_at) AS grp FROM marked
)
SELECT station_id, any_value(updated_at) AS updated_at, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at, count(*) AS runs,
       CAST(epoch_us(max(ingested_at)) - epoch_us(any_value(updated_at)) AS DOUBLE) / 3600000000.0 AS stale_hours
FROM grouped WHERE updated_at IS NOT NULL
GROUP BY station_id, grp HAVING count(*) >= 2
