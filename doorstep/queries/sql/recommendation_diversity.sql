WITH members AS (
    SELECT list_id, listing_features.*
    FROM (SELECT DISTINCT list_id, base_id, unnest(recommended_ids) AS id FROM recommendation_lists)
    JOIN listing_features USING (id)
    WHERE id IS DISTINCT FROM base_id
),
pairs AS (
    SELECT a.list_id, a.id, a.city,
           (2 * coalesce(1 - abs(a.price - b.price) / a.price_range, 1)
            + coalesce(1 - abs(a.bedrooms - b.bedrooms) / a.bedrooms_range, 1)
            + if(a.city = b.city, 1, 0)
            + 4 * coalesce(len(list_intersect(a.amenities, b.amenities))
                           / nullif(len(list_distinct(a.amenities || b.amenities)), 0), 1)) / 8 AS score
    FROM members a JOIN members b ON a.list_id = b.list_id AND a.id != b.id
)
SELECT list_id, count(DISTINCT id) AS n_members, avg(score) AS mean_similarity, max(score) AS max_similarity,
       count(DISTINCT city) AS n_cities
FROM pairs
GROUP BY list_id
