SELECT anonymous_id, user_ids[list_position(event_counts, list_max(event_counts))] AS id,
       list_max(event_counts) / list_sum(event_counts) AS login_share, coalesce(id != user_ids[1], false) AS differs
FROM device_user_counts
WHERE len(user_ids) <= 7
