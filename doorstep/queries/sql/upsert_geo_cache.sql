SELECT * EXCLUDE (raw_data_json, succeeded), if(cep IN (SELECT cep FROM cep_cache), 'replaced', 'inserted') AS outcome
FROM best_geo_answers
WHERE succeeded
UNION ALL
SELECT * EXCLUDE (raw_data_json, succeeded), 'failed'
FROM best_geo_answers ANTI JOIN cep_cache USING (cep)
WHERE NOT succeeded
UNION ALL
SELECT coalesce(COLUMNS(* EXCLUDE (raw_data_json)), ''), 'kept'
FROM cep_cache
WHERE cep NOT IN (SELECT cep FROM best_geo_answers WHERE succeeded)
