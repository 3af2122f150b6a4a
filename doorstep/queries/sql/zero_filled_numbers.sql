SELECT anonymized_listing_id,
       coalesce(COLUMNS('^(price|usable_areas|total_areas|bathrooms|bedrooms|suites|parking_spaces)$'), 0)::DOUBLE
FROM current_listings
