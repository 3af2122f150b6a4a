SELECT len(user_ids) AS n_users, count(*) AS n_devices,
       sum(coalesce(list_sum(event_counts), 0) + d.n_anonymous)::BIGINT AS n_events,
       sum(d.n_anonymous)::BIGINT AS n_anonymous,
       sum(sum(if(len(user_ids) > 0, d.n_anonymous, 0))) OVER (ORDER BY len(user_ids))::BIGINT AS n_resolved
FROM device_user_counts d
GROUP BY len(user_ids)
