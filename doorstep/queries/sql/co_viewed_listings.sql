WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS n_sessions FROM (
        SELECT DISTINCT anonymized_session_id, anonymized_listing_id AS id FROM clean_events
        WHERE trim(anonymized_session_id, ' ') != '' AND anonymized_listing_id IS NOT NULL AND is_bot IS NOT TRUE
    )
)
SELECT a.id AS base_id, (row_number() OVER (PARTITION BY a.id ORDER BY count(*) DESC, b.id))::INT AS pair_rank,
       b.id AS other_id, count(*) AS n_shared, count(*) / sqrt(a.n_sessions * b.n_sessions) AS cosine
FROM seen a JOIN seen b ON a.anonymized_session_id = b.anonymized_session_id AND a.id != b.id
GROUP BY a.id, b.id, a.n_sessions, b.n_sessions
HAVING count(*) >= 2
QUALIFY pair_rank <= 10
