WITH known AS (
    SELECT * FROM clean_events WHERE written_listing_id IN (SELECT anonymized_listing_id FROM listing_key_map)
),
owners AS (
    SELECT anonymized_anonymous_id,
           if(count(DISTINCT anonymized_user_id) > 7,
              first(anonymized_user_id ORDER BY collector_ts NULLS LAST, anonymized_user_id),
              min(anonymized_user_id)) AS owner
    FROM known
    WHERE anonymized_user_id IS NOT NULL
    GROUP BY anonymized_anonymous_id
),
with_users AS (
    SELECT *, dense_rank() OVER (ORDER BY coalesce(anonymized_user_id, owner, anonymized_anonymous_id)) AS user_id
    FROM known LEFT JOIN owners USING (anonymized_anonymous_id) JOIN listing_key_map USING (anonymized_listing_id)
    WHERE has_address AND coalesce(anonymized_user_id, anonymized_anonymous_id) IS NOT NULL
)
SELECT listing_id_numeric AS listing_id, user_id, dense_rank() OVER (ORDER BY anonymized_session_id) AS session_id,
       event_type, dt, collector_timestamp, platform, collector_ts AS event_ts
FROM with_users
WHERE anonymized_session_id IS NOT NULL
