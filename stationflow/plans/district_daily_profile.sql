-- uses: stg_availability, stg_stations
-- Per district, weekday and UTC hour of day over all history: stations, readings, mean bikes, mean fill ratio.
SELECT s.city_district,
       CAST(dayofweek(a.updated_at) AS INTEGER) AS day_of_week,
       CAST(hour(a.updated_at) AS INTEGER) AS hour_of_day,
       count(DISTINCT a.station_id) AS stations,
       count(*) AS readings,
       avg(a.bikes_available) AS avg_bikes_available,
       avg(a.bikes_available / s.capacity) AS avg_fill_ratio
FROM stg_availability a
LEFT JOIN stg_stations s USING (station_id)
WHERE a.updated_at IS NOT NULL
GROUP BY 1, 2, 3
