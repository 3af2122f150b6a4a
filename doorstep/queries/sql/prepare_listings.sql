SELECT anonymized_listing_id, listing_id_numeric, dt, created_at, updated_at, price, usable_areas, total_areas,
       bathrooms,
       bedrooms, suites, parking_spaces, raw.amenities AS amenities, unit_type, description, cep, geo.state, geo.city,
       geo.neighborhood, geo.street, geo.longitude, geo.latitude
FROM latest_active_versions
JOIN listing_key_map USING (anonymized_listing_id)
LEFT JOIN refresh_geo_cache geo USING (cep)
WHERE has_address
