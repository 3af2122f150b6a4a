SELECT c.anonymized_listing_id, count(e.anonymized_listing_id) AS n_events, count(*) FILTER (is_bot) AS n_bot_events,
       count(DISTINCT anonymized_session_id) AS n_sessions, count(DISTINCT anonymized_anonymous_id) AS n_devices,
       count(DISTINCT anonymized_user_id) AS n_users, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM current_listings c LEFT JOIN clean_events e USING (anonymized_listing_id)
GROUP BY c.anonymized_listing_id
