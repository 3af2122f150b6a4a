WITH per_list AS (
    SELECT list_id, count(*) AS n, avg(similarity_score) AS mean, list(recommended_id) AS scored_ids
    FROM rank_recommendations
    GROUP BY list_id
)
SELECT model, count(*) AS n_lists, coalesce(sum(len(recommended_ids)), 0)::BIGINT AS n_entries,
       coalesce(sum(n), 0)::BIGINT AS n_scored, count(n) AS n_scored_lists, avg(mean) AS mean_similarity,
       len(list_distinct(flatten(list(scored_ids)))) / (SELECT nullif(count(*), 0) FROM current_listings)
           AS catalog_coverage
FROM recommendation_lists LEFT JOIN per_list USING (list_id)
GROUP BY model
