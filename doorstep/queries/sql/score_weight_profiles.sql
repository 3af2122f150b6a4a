WITH profiles AS (
    SELECT profile_name, list_transform(
        [w_price, w_usable_areas, w_bedrooms, w_bathrooms, w_city, w_neighborhood, w_unit_type, w_amenities],
        lambda weight: if(isfinite(weight), weight, 0)) AS weights
    FROM weight_profiles
)
SELECT profile_name, base_id, recommended_id,
       CASE WHEN list_sum(weights) > 0 THEN list_dot_product(weights, [price_term, usable_areas_term, bedrooms_term,
           bathrooms_term, city_term, neighborhood_term, unit_type_term, amenities_term]) / list_sum(weights)
       ELSE 0 END AS similarity_score
FROM recommended_pairs, profiles
