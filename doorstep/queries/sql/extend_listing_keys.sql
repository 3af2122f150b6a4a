SELECT anonymized_listing_id, listing_id_numeric, false AS is_new FROM prior_listing_keys
UNION ALL
SELECT anonymized_listing_id,
       (SELECT coalesce(max(listing_id_numeric), 0) FROM prior_listing_keys)
           + row_number() OVER (ORDER BY anonymized_listing_id),
       true
FROM current_listings ANTI JOIN prior_listing_keys USING (anonymized_listing_id)
