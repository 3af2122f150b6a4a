WITH first_load AS (SELECT * FROM attributed_events WHERE dt < DATE '2024-03-01'),
old_owners AS (
    SELECT anonymized_anonymous_id,
           if(count(DISTINCT anonymized_user_id) > 7,
              first(anonymized_user_id ORDER BY collector_ts NULLS LAST, anonymized_user_id),
              min(anonymized_user_id)) AS owner
    FROM first_load
    WHERE anonymized_user_id IS NOT NULL
    GROUP BY anonymized_anonymous_id
)
SELECT anonymized_anonymous_id AS anonymous_id, coalesce(owner, anonymized_anonymous_id) AS old_user_id,
       unified_user_id AS new_user_id, count(*) AS n_events
FROM first_load LEFT JOIN old_owners USING (anonymized_anonymous_id)
WHERE anonymized_user_id IS NULL AND old_user_id != new_user_id
GROUP BY ALL
