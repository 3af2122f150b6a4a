SELECT cep, n_listings FROM geo_cache_misses JOIN best_geo_answers USING (cep) WHERE NOT succeeded
