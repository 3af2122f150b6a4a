SELECT kind, source_id, row_number() OVER (PARTITION BY kind ORDER BY source_id) AS numeric_id
FROM (
    SELECT 'listing' AS kind, anonymized_listing_id AS source_id FROM clean_events
    UNION SELECT 'user', anonymized_user_id FROM clean_events
    UNION SELECT 'device', anonymized_anonymous_id FROM clean_events
    UNION SELECT 'session', anonymized_session_id FROM clean_events
)
WHERE source_id IS NOT NULL
