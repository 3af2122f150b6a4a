SELECT anonymized_listing_id, row_number() OVER (ORDER BY anonymized_listing_id) AS listing_id_numeric,
       (state || city || neighborhood) IS NOT NULL AS has_address
FROM current_listings
