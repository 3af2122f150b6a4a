SELECT base_id,
       (row_number() OVER (PARTITION BY base_id ORDER BY round(similarity_score, 9) DESC, recommended_id))::INT
           AS score_rank,
       recommended_id, similarity_score
FROM listing_pairs
WHERE base_state = state AND base_city = city AND base_neighborhood = neighborhood
  AND state != '' AND city != '' AND neighborhood != '' AND base_id != recommended_id
QUALIFY score_rank <= 10
