WITH RECURSIVE unshared AS (
    SELECT anonymous_id, user_id FROM device_logins SEMI JOIN resolve_identities USING (anonymous_id)
    WHERE user_id IS NOT NULL
),
reaches(user_id, other_id) AS (
    SELECT anonymized_user_id, anonymized_user_id FROM clean_events WHERE anonymized_user_id IS NOT NULL
    UNION
    SELECT reaches.user_id, b.user_id
    FROM reaches JOIN unshared a ON a.user_id = reaches.other_id JOIN unshared b USING (anonymous_id)
),
members AS (SELECT user_id, min(other_id) AS group_id, count(*) AS n_users FROM reaches GROUP BY user_id),
devices AS (
    SELECT group_id, count(DISTINCT anonymous_id) AS n_devices
    FROM members LEFT JOIN unshared USING (user_id)
    GROUP BY group_id
)
SELECT user_id AS anonymized_user_id, group_id, n_users, n_devices FROM members JOIN devices USING (group_id)
