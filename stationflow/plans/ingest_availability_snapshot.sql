-- uses: fetched_runs
-- One landed document per availability file: its path, envelope text and record count.
-- When several runs name the same file, the run with the latest envelope time owns the path, then the later load.
SELECT source_file AS path, ingested_at, count(*) AS total FROM fetched_runs GROUP BY source_file, ingested_at
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY TRY_CAST(ingested_at AS TIMESTAMPTZ) DESC NULLS LAST, max(loaded_at) DESC, ingested_at DESC) = 1
