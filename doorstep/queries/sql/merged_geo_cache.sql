SELECT * EXCLUDE (outcome) FROM upsert_geo_cache
