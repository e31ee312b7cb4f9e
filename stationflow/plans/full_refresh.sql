-- uses: stg_availability, stg_stations, mart_station_availability, mart_demand_forecast
-- Row count of each published relation.
SELECT 'stg_availability' AS relation, count(*) AS row_count FROM stg_availability
UNION ALL SELECT 'stg_stations', count(*) FROM stg_stations
UNION ALL SELECT 'mart_station_availability', count(*) FROM mart_station_availability
UNION ALL SELECT 'mart_demand_forecast', count(*) FROM mart_demand_forecast
