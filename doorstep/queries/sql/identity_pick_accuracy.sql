WITH earlier AS (
    SELECT anonymized_anonymous_id, anonymized_user_id AS user_id, count(*) AS n, min(collector_ts) AS first_seen
    FROM clean_events
    WHERE event_ts < TIMESTAMP '2024-03-01' AND anonymized_user_id IS NOT NULL
    GROUP BY ALL
),
picks AS (
    SELECT anonymized_anonymous_id, min(user_id) AS smallest, first(user_id ORDER BY n DESC, user_id) AS most_frequent,
           first(user_id ORDER BY first_seen NULLS LAST, user_id) AS earliest
    FROM earlier
    GROUP BY anonymized_anonymous_id
    HAVING count(*) > 1
)
SELECT pick, count(*) AS n_logins, count(*) FILTER (picked = anonymized_user_id) AS n_right,
       n_right / n_logins AS accuracy
FROM (SELECT * FROM picks UNPIVOT (picked FOR pick IN (smallest, most_frequent, earliest)))
JOIN clean_events USING (anonymized_anonymous_id)
WHERE event_ts >= TIMESTAMP '2024-03-01' AND anonymized_user_id IS NOT NULL
GROUP BY pick
