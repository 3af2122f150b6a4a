WITH priced AS (
    SELECT e.*, h.price
    FROM prepare_events e
    JOIN listing_key_map k ON e.listing_id = k.listing_id_numeric
    ASOF LEFT JOIN listing_history h
        ON k.anonymized_listing_id = h.anonymized_listing_id AND e.event_ts::DATE >= h.valid_from
    WHERE e.event_ts IS NOT NULL
)
SELECT session_id, first(p.user_id ORDER BY event_ts, listing_id, p.user_id) AS user_id, min(event_ts) AS started_at,
       list(listing_id ORDER BY event_ts, listing_id) AS listing_ids,
       list(price ORDER BY event_ts, listing_id) AS prices,
       if(started_at < TIMESTAMP '2024-03-01', 'train', 'test') AS split_name
FROM priced p
GROUP BY session_id
