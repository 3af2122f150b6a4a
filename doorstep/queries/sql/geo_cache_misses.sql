SELECT cep, count(*) AS n_listings
FROM current_listings ANTI JOIN cep_cache USING (cep)
WHERE (state || city || neighborhood) IS NOT NULL AND cep != ''
GROUP BY cep
