SELECT coalesce(COLUMNS(*), '') FROM cep_cache
UNION ALL
SELECT * EXCLUDE (succeeded) FROM best_geo_answers SEMI JOIN geo_cache_misses USING (cep)
