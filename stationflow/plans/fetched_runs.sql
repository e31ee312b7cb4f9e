-- What each landed availability file fetched: rows of its latest load, identical rows once.
SELECT DISTINCT * FROM avail_records
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file, ingested_at)
