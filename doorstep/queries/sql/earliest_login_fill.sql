WITH earliest AS (
    SELECT anonymous_id, first(user_id ORDER BY first_seen NULLS LAST, user_id) AS owner
    FROM device_logins
    WHERE user_id IS NOT NULL
    GROUP BY anonymous_id
)
SELECT anonymized_user_id, anonymized_anonymous_id, anonymized_session_id, collector_ts,
       coalesce(anonymized_user_id, owner, anonymized_anonymous_id) AS unified_user_id
FROM clean_events LEFT JOIN earliest ON anonymous_id = anonymized_anonymous_id
