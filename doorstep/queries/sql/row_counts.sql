SELECT 'raw_events' AS table_name, count(*) AS n_rows FROM raw_events
UNION ALL SELECT 'raw_listings', count(*) FROM raw_listings
UNION ALL SELECT 'catalog', count(*) FROM current_listings
UNION ALL SELECT 'identities', count(*) FROM resolve_identities
UNION ALL
SELECT kind || '_keys', count(source_id)
FROM (VALUES ('listing'), ('user'), ('device'), ('session')) kinds(kind) LEFT JOIN build_key_maps USING (kind)
GROUP BY kind
