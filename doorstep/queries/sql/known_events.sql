SELECT listing_id_numeric AS listing_id, anonymized_user_id, anonymized_anonymous_id, anonymized_session_id, event_type,
       dt, collector_ts AS event_ts
FROM clean_events e LEFT JOIN listing_key_map k ON k.anonymized_listing_id = e.anonymized_listing_id AND has_address
WHERE written_listing_id IN (SELECT anonymized_listing_id FROM listing_key_map)
