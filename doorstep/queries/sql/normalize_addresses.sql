SELECT anonymized_listing_id, state, city, neighborhood, cep, (state || city || neighborhood) IS NOT NULL AS has_address
FROM typed_versions
