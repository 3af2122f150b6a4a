SELECT anonymous_id,
       coalesce(list(user_id ORDER BY user_id) FILTER (user_id IS NOT NULL), []) AS user_ids,
       coalesce(list(n ORDER BY user_id) FILTER (user_id IS NOT NULL), []) AS event_counts,
       coalesce(sum(n) FILTER (user_id IS NULL), 0)::BIGINT AS n_anonymous
FROM device_logins
GROUP BY anonymous_id
