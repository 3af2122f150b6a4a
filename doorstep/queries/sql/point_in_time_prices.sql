SELECT anonymized_listing_id, anonymized_session_id, event_date, event_ts, listing_snapshot_date, price, bedrooms
FROM point_in_time_events
