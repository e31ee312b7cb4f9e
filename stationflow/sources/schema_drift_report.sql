-- uses: landed_records
-- Undeclared record keys, and declared keys missing from records.
WITH r AS (
  SELECT feed, source_file, json_keys(rec) AS keys,
         CASE WHEN feed = 'availability' THEN ['stationcode', 'name', 'is_installed', 'capacity', 'numdocksavailable',
                'numbikesavailable', 'mechanical', 'ebike', 'is_renting', 'is_returning', 'duedate', 'coordonnees_geo',
                'nom_arrondissement_communes', 'code_insee_commune', 'station_opening_hours']
              ELSE ['stationcode', 'name', 'capacity', 'coordonnees_geo', 'station_opening_hours'] END AS declared
  FROM landed_records WHERE feed <> 'unknown' AND json_type(rec) = 'OBJECT'
), k AS (
  SELECT feed, source_file, unnest(list_filter(keys, lambda x: NOT list_contains(declared, x))) AS key_name, 'unknown' AS kind FROM r
  UNION ALL
  SELECT feed, source_file, unnest(list_filter(declared, lambda x: NOT list_contains(keys, x))), 'missing' FROM r
)
SELECT feed, key_name, kind, count(*) AS records, count(DISTINCT source_file) AS files FROM k GROUP BY 1, 2, 3
