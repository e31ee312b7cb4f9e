-- uses: stg_availability
-- Hour bucket, weekday (0 = Sunday) and hour of day in UTC.
SELECT station_id, ingested_at, updated_at, date_trunc('hour', updated_at) AS hour_bucket,
       CAST(dayofweek(updated_at) AS INTEGER) AS day_of_week, CAST(hour(updated_at) AS INTEGER) AS hour_of_day
FROM stg_availability
