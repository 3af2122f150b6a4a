-- Each distinct pair of base and recommended listing, with all its terms.
SELECT base_id, recommended_id,
       coalesce(1 - abs(a.price - b.price) / a.price_range, 1) AS price_term,
       coalesce(1 - abs(a.usable_areas - b.usable_areas) / a.usable_areas_range, 1) AS usable_areas_term,
       coalesce(1 - abs(a.bedrooms - b.bedrooms) / a.bedrooms_range, 1) AS bedrooms_term,
       coalesce(1 - abs(a.bathrooms - b.bathrooms) / a.bathrooms_range, 1) AS bathrooms_term,
       if(a.city = b.city, 1, 0)::DOUBLE AS city_term,
       if(a.neighborhood = b.neighborhood, 1, 0)::DOUBLE AS neighborhood_term,
       if(a.unit_type = b.unit_type, 1, 0)::DOUBLE AS unit_type_term,
       coalesce(len(list_intersect(a.amenities, b.amenities))
                / nullif(len(list_distinct(a.amenities || b.amenities)), 0), 1) AS amenities_term,
       (2 * price_term + bedrooms_term + city_term + 4 * amenities_term) / 8 AS similarity_score
FROM (SELECT DISTINCT base_id, unnest(recommended_ids) AS recommended_id FROM recommendation_lists)
JOIN listing_features a ON a.id = base_id
JOIN listing_features b ON b.id = recommended_id
