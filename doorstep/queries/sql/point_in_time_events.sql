SELECT e.anonymized_listing_id, e.anonymized_session_id, e.event_type, e.event_date, e.event_ts,
       h.valid_from AS listing_snapshot_date, h.price, h.usable_areas, h.bedrooms, h.unit_type
FROM clean_events e
ASOF LEFT JOIN listing_history h ON e.anonymized_listing_id = h.anonymized_listing_id AND e.event_date >= h.valid_from
