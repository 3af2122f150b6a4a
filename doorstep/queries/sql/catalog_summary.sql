SELECT anonymized_listing_id, dt, updated_at, city, cep, price, usable_areas, bedrooms FROM current_listings
