SELECT dt, count(*) AS n_events, count(*) - count(DISTINCT raw) AS n_repeats, count(*) FILTER (is_bot) AS n_bots,
       count(*) FILTER (anonymized_user_id IS NULL) AS n_anonymous, count(*) FILTER (collector_ts IS NULL) AS n_no_time,
       count(*) FILTER (event_date < dt) AS n_late, max(dt - event_date)::INT AS max_delay_days
FROM clean_events
GROUP BY dt
