-- The catalog with missing numbers as 0, and each number's range on every row.
SELECT anonymized_listing_id AS id, state, city, neighborhood, cep, unit_type, amenities, c.usable_areas AS stated_area,
       coalesce(COLUMNS('^(price|usable_areas|bedrooms|bathrooms)$'), 0)::DOUBLE AS '\1',
       nullif(max(coalesce(COLUMNS('^(price|usable_areas|bedrooms|bathrooms)$'), 0)::DOUBLE) OVER ()
              - min(coalesce(COLUMNS('^(price|usable_areas|bedrooms|bathrooms)$'), 0)::DOUBLE) OVER (), 0) AS '\1_range'
FROM current_listings c
