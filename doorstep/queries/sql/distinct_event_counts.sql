SELECT event_date, event_type, count(DISTINCT struct_update(raw, dt := '', month := '')) AS n_events
FROM clean_events
GROUP BY event_date, event_type
