SELECT anonymized_anonymous_id AS anonymous_id, anonymized_user_id AS user_id, count(*) AS n,
       min(collector_ts) AS first_seen
FROM clean_events
WHERE anonymized_anonymous_id IS NOT NULL
GROUP BY ALL
