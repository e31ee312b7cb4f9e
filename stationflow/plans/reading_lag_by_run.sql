-- uses: stg_availability
-- Per run, the age of its readings.
SELECT ingested_at, count(*) AS readings, count(updated_at) AS timed,
       max(lag) AS max_lag_s, avg(lag) AS mean_lag_s,
       count(*) FILTER (WHERE lag > 3600) AS late_readings, count(*) FILTER (WHERE lag < 0) AS future_readings
FROM (SELECT *, CAST(epoch_us(ingested_at) - epoch_us(updated_at) AS DOUBLE) / 1e6 AS lag FROM stg_availability)
GROUP BY ingested_at
