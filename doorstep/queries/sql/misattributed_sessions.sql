WITH single_logins AS (
    SELECT anonymized_session_id, min(anonymized_user_id) AS login_id
    FROM clean_events
    GROUP BY anonymized_session_id
    HAVING count(DISTINCT anonymized_user_id) = 1
)
SELECT anonymized_session_id, login_id, count(unified_user_id) AS n_events,
       count(*) FILTER (unified_user_id != login_id) AS n_misattributed
FROM attributed_events JOIN single_logins USING (anonymized_session_id)
GROUP BY anonymized_session_id, login_id
HAVING n_misattributed > 0
