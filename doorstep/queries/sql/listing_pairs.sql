-- Every ordered pair of listings with its score. Conditions on the pair narrow the join.
SELECT a.id AS base_id, b.id AS recommended_id,
       a.state AS base_state, a.city AS base_city, a.neighborhood AS base_neighborhood, a.cep AS base_cep,
       a.stated_area AS base_area, b.state, b.city, b.neighborhood, b.cep, b.stated_area,
       (2 * coalesce(1 - abs(a.price - b.price) / a.price_range, 1)
        + coalesce(1 - abs(a.bedrooms - b.bedrooms) / a.bedrooms_range, 1)
        + if(a.city = b.city, 1, 0)
        + 4 * coalesce(len(list_intersect(a.amenities, b.amenities))
                       / nullif(len(list_distinct(a.amenities || b.amenities)), 0), 1)) / 8 AS similarity_score
FROM listing_features a, listing_features b
