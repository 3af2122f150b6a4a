SELECT e.*, l.* EXCLUDE (anonymized_listing_id, listing_id_numeric, dt, created_at, updated_at, description)
FROM prepare_events e JOIN prepare_listings l ON e.listing_id = l.listing_id_numeric
