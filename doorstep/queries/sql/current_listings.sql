SELECT anonymized_listing_id, dt, created_at, updated_at, state, city, neighborhood, cep, price, usable_areas,
       total_areas, bathrooms, bedrooms, suites, parking_spaces, amenities, unit_type
FROM latest_active_versions
