SELECT event_date, count(*) FILTER (dt < DATE '2024-03-01') AS n_before, count(*) AS n_after,
       count(DISTINCT anonymized_session_id) AS n_sessions
FROM clean_events
GROUP BY event_date
