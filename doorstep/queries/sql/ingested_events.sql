SELECT listing_id_numeric AS listing_id, anonymized_user_id, anonymized_anonymous_id, anonymized_session_id, event_type,
       dt, event_ts
FROM clean_events JOIN prior_listing_keys k ON k.anonymized_listing_id = written_listing_id
