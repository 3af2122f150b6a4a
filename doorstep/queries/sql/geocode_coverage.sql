SELECT state, city, count(*) AS n_listings,
       count(*) FILTER (lookup_result = 'found') AS n_found, count(*) FILTER (lookup_result = 'failed') AS n_failed,
       count(*) FILTER (lookup_result = 'uncached') AS n_uncached,
       count(*) FILTER (lookup_result = 'no_code') AS n_no_code,
       count(*) FILTER (city_conflict) AS n_conflicts, count(latitude) / count(*) AS located_share
FROM geocode_with_fallback
GROUP BY state, city
