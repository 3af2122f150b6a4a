SELECT dt, CASE WHEN written.anonymized_listing_id IS NULL THEN 'unknown_listing'
                WHEN trimmed.has_address IS NOT TRUE THEN 'no_address'
                WHEN anonymized_user_id IS NULL AND anonymized_anonymous_id IS NULL THEN 'no_user'
                WHEN anonymized_session_id IS NULL THEN 'no_session' ELSE 'kept' END AS outcome,
       count(*) AS n_events
FROM clean_events e
LEFT JOIN listing_key_map written ON written.anonymized_listing_id = e.written_listing_id
LEFT JOIN listing_key_map trimmed ON trimmed.anonymized_listing_id = e.anonymized_listing_id
GROUP BY ALL
