WITH cached AS (
    SELECT cep,
           nullif(regexp_replace(trim(lower(COLUMNS(['state', 'city', 'neighborhood'])), ' '), '[\s\v]+', ' ', 'g'),
           ''),
           try_cast(regexp_extract(COLUMNS(['latitude', 'longitude']), '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DOUBLE)
    FROM cep_cache
    WHERE cep != ''
)
SELECT anonymized_listing_id, own.cep,
       CASE WHEN own.cep IS NULL OR own.cep = '' THEN 'no_code' WHEN cached.cep IS NULL THEN 'uncached'
            WHEN cached.city IS NULL THEN 'failed' ELSE 'found' END AS lookup_result,
       coalesce(cached.state, own.state) AS state,
       coalesce(cached.city, own.city) AS city,
       coalesce(cached.neighborhood, own.neighborhood) AS neighborhood,
       coalesce(own.city != '' AND own.city != cached.city, false) AS city_conflict,
       if(abs(cached.latitude) <= 90 AND abs(cached.longitude) <= 180, cached.latitude, NULL) AS latitude,
       if(abs(cached.latitude) <= 90 AND abs(cached.longitude) <= 180, cached.longitude, NULL) AS longitude
FROM current_listings own LEFT JOIN cached ON own.cep = cached.cep
