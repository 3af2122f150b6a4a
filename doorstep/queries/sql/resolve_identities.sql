SELECT anonymous_id, user_ids[1] AS id, len(user_ids) AS n_users FROM device_user_counts WHERE len(user_ids) <= 7
