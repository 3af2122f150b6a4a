SELECT anonymized_listing_id, anonymized_user_id, anonymized_anonymous_id, anonymized_session_id, event_type, dt,
       event_date, collector_ts, event_ts, is_bot
FROM clean_events
