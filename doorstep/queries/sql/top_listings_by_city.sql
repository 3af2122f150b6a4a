WITH visits AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, state, city, anonymized_listing_id,
           count(DISTINCT anonymized_session_id) AS n_sessions
    FROM clean_events JOIN current_listings USING (anonymized_listing_id)
    WHERE anonymized_session_id IS NOT NULL AND event_date IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, state, city,
       (row_number() OVER (PARTITION BY week_start, state, city ORDER BY n_sessions DESC, anonymized_listing_id))::INT
           AS visit_rank,
       anonymized_listing_id, n_sessions
FROM visits
QUALIFY visit_rank <= 10
