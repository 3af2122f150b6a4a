SELECT anonymized_listing_id, state, city, neighborhood, cep
FROM current_listings
WHERE (state || city || neighborhood) IS NOT NULL
