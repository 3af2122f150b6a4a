WITH versions AS (
    SELECT anonymized_listing_id, count(*) AS n_versions, count(*) FILTER (status = 'ACTIVE') AS n_active,
           first(status ORDER BY recency DESC) AS latest_status
    FROM typed_versions
    WHERE anonymized_listing_id IS NOT NULL
    GROUP BY anonymized_listing_id
)
SELECT anonymized_listing_id, n_versions, n_active,
       CASE WHEN n_active = 0 THEN 'never_active' WHEN has_address THEN 'kept' ELSE 'no_address' END AS outcome,
       latest_status, outcome = 'kept' AND latest_status IS DISTINCT FROM 'ACTIVE' AS is_stale,
       (SELECT count(*) FROM raw_events e WHERE e.anonymized_listing_id = versions.anonymized_listing_id) AS n_events
FROM versions LEFT JOIN listing_key_map USING (anonymized_listing_id)
