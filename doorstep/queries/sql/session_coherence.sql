WITH scored AS (
    SELECT anonymized_session_id, a.city = b.city AS same_city,
           (2 * coalesce(1 - abs(a.price - b.price) / a.price_range, 1)
            + coalesce(1 - abs(a.bedrooms - b.bedrooms) / a.bedrooms_range, 1)
            + if(a.city = b.city, 1, 0)
            + 4 * coalesce(len(list_intersect(a.amenities, b.amenities))
                           / nullif(len(list_distinct(a.amenities || b.amenities)), 0), 1)) / 8 AS score
    FROM session_moves JOIN listing_features a ON a.id = from_id JOIN listing_features b ON b.id = to_id
)
SELECT anonymized_session_id, count(*) AS n_moves, avg(score) AS mean_similarity, min(score) AS min_similarity,
       count(*) FILTER (same_city) AS n_same_city
FROM scored
GROUP BY anonymized_session_id
