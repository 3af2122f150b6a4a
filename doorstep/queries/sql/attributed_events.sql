WITH owners AS (
    SELECT anonymous_id, count(*) > 7 AS is_shared,
           if(is_shared, first(user_id ORDER BY first_seen NULLS LAST, user_id), min(user_id)) AS owner
    FROM device_logins
    WHERE user_id IS NOT NULL
    GROUP BY anonymous_id
)
SELECT e.*, coalesce(anonymized_user_id, owner, anonymized_anonymous_id) AS unified_user_id,
       CASE WHEN anonymized_user_id IS NOT NULL THEN 'login' WHEN is_shared THEN 'shared_device'
            WHEN NOT is_shared THEN 'device' WHEN anonymized_anonymous_id IS NOT NULL THEN 'anonymous'
            ELSE 'none' END AS user_source
FROM clean_events e LEFT JOIN owners ON anonymous_id = anonymized_anonymous_id
