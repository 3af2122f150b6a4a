WITH per_session AS (
    SELECT unified_user_id, anonymized_session_id, min(event_ts) AS started_at, max(event_ts) AS ended_at,
           count(*) AS n_events, count(DISTINCT anonymized_listing_id) AS n_listings
    FROM attributed_events
    WHERE unified_user_id IS NOT NULL AND anonymized_session_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT unified_user_id, anonymized_session_id, row_number() OVER by_start AS session_number, started_at, ended_at,
       n_events, n_listings, epoch_ms(started_at) - epoch_ms(lag(ended_at) OVER by_start) AS gap_ms
FROM per_session
WINDOW by_start AS (PARTITION BY unified_user_id ORDER BY started_at, anonymized_session_id)
