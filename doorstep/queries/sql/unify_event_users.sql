SELECT anonymized_listing_id, anonymized_user_id, anonymized_anonymous_id, anonymized_session_id, collector_ts,
       unified_user_id, user_source
FROM attributed_events
