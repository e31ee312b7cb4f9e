-- Availability records failing validation, with the reason.
SELECT source_file, pos, timezone('UTC', loaded_at) AS loaded_at, stationcode,
       CASE WHEN stationcode IS NULL THEN 'null_station' ELSE 'null_bikes' END AS reason
FROM avail_records WHERE stationcode IS NULL OR numbikesavailable IS NULL
