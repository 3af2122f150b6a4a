SELECT list_id,
       (row_number() OVER (PARTITION BY list_id ORDER BY round(similarity_score, 9) DESC, recommended_id))::INT
           AS score_rank,
       base_id, recommended_id, similarity_score
FROM (SELECT list_id, base_id, unnest(recommended_ids) AS recommended_id FROM recommendation_lists)
JOIN pair_similarity USING (base_id, recommended_id)
WHERE base_id != recommended_id
