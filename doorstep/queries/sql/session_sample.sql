SELECT anonymized_session_id, anonymized_listing_id, anonymized_user_id, event_type, dt, event_ts
FROM clean_events
WHERE ('0x' || left(md5('42:' || anonymized_session_id), 8))::BIGINT < 0.1 * 4294967296
