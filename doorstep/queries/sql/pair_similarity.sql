SELECT base_id, recommended_id, price_term, bedrooms_term, city_term, amenities_term, similarity_score
FROM recommended_pairs
