-- uses: stg_stations
-- The five nearest other stations of each located station, by comparing every pair (test oracle only).
SELECT station_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance_m FROM (
  SELECT a.station_id, b.station_id AS neighbour_id,
         2 * 6371008.8 * asin(least(1.0, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m,
         row_number() OVER (PARTITION BY a.station_id ORDER BY distance_m ASC, b.station_id ASC) AS rank
  FROM stg_stations a JOIN stg_stations b ON a.station_id <> b.station_id
  WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL
) WHERE rank <= 5
