SELECT cep, anonymized_listing_id, geo.state, geo.city, geo.neighborhood, street, longitude, latitude
FROM listings_with_address LEFT JOIN (SELECT coalesce(COLUMNS(*), '') FROM cep_cache) geo USING (cep)
