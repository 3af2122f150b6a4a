SELECT anonymized_session_id, anonymized_listing_id, anonymized_user_id, event_type, event_ts,
       min(event_ts) OVER (PARTITION BY anonymized_session_id) AS session_start,
       CASE WHEN session_start < TIMESTAMP '2024-03-01' THEN 'train' WHEN session_start IS NOT NULL THEN 'test' END
           AS split_name
FROM clean_events
WHERE anonymized_session_id IS NOT NULL
