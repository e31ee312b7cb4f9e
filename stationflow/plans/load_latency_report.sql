-- Delay from run to load per loaded file, and out-of-order arrival.
WITH loads AS (
  SELECT DISTINCT 'availability' AS feed, source_file, ingested_at, loaded_at FROM avail_records
  UNION ALL
  SELECT DISTINCT 'stations', source_file, ingested_at, loaded_at FROM station_records
), typed AS (
  SELECT feed, source_file, timezone('UTC', TRY_CAST(ingested_at AS TIMESTAMPTZ)) AS run_at, timezone('UTC', loaded_at) AS loaded_at FROM loads
)
SELECT t.feed, t.source_file, t.run_at, t.loaded_at,
       CAST(epoch_us(t.loaded_at) - epoch_us(t.run_at) AS DOUBLE) / 1e6 AS delay_s,
       EXISTS (SELECT 1 FROM typed o WHERE o.feed = t.feed AND o.run_at > t.run_at AND o.loaded_at < t.loaded_at) AS out_of_order
FROM typed t
