-- uses: mart_station_availability
-- Rows and readings per UTC date partition of the hourly mart.
SELECT CAST(hour_bucket AS DATE) AS day, count(*) AS rows, CAST(sum(sample_count) AS BIGINT) AS readings
FROM mart_station_availability GROUP BY 1
