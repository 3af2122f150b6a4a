WITH targets AS (
    SELECT model, list_position(recommended_ids[1:10], anonymized_listing_id) AS place
    FROM recommendation_lists JOIN timed_views USING (anonymized_session_id)
    WHERE epoch_us(event_ts) > epoch_us(served_at) AND anonymized_listing_id IS DISTINCT FROM base_id
    QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY event_ts, anonymized_listing_id) = 1
)
SELECT model, count(*) AS n_lists, count(place) AS n_hits, n_hits / n_lists AS hit_rate,
       avg(coalesce(1 / place, 0)) AS mrr
FROM targets
GROUP BY model
