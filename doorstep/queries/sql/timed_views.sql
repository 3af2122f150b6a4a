SELECT * FROM clean_events
WHERE anonymized_session_id IS NOT NULL AND anonymized_listing_id IS NOT NULL AND event_ts IS NOT NULL
