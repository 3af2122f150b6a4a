SELECT anonymized_listing_id, anonymized_user_id, anonymized_session_id, event_type, event_ts
FROM clean_events
WHERE dt = DATE '2024-03-01'
