SELECT anonymized_listing_id, status, dt, created_at, updated_at, price, usable_areas, total_areas, ceiling_height,
       bathrooms, bedrooms, suites, parking_spaces, floors
FROM typed_versions
