SELECT anonymized_session_id,
       list(anonymized_listing_id ORDER BY event_ts, anonymized_listing_id) AS listing_ids,
       list(event_type ORDER BY event_ts, anonymized_listing_id, event_type NULLS FIRST) AS event_types,
       count(*) AS n_events, min(event_ts) AS started_at, max(event_ts) AS ended_at
FROM timed_views
GROUP BY anonymized_session_id
