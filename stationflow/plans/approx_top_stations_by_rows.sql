-- Station codes with the most raw availability rows (exact counts), top 20.
SELECT CAST(row_number() OVER (ORDER BY approx_rows DESC, stationcode ASC) AS INTEGER) AS rank, stationcode, approx_rows
FROM (SELECT stationcode, count(*) AS approx_rows FROM avail_records WHERE stationcode IS NOT NULL GROUP BY stationcode)
ORDER BY approx_rows DESC, stationcode ASC LIMIT 20
