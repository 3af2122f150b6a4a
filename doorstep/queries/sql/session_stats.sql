SELECT count(*) AS n_events, count(DISTINCT session_id) AS n_sessions, count(DISTINCT user_id) AS n_users,
       ((200 * n_sessions + n_users) // nullif(2 * n_users, 0)) / 100 AS sessions_per_user
FROM prepare_events
