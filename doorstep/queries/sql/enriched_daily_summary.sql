SELECT dt, count(*) AS n_events, count(DISTINCT user_id) AS n_users, count(DISTINCT session_id) AS n_sessions,
       count(DISTINCT listing_id) AS n_listings, count(*) FILTER (latitude != '' AND longitude != '') AS n_located,
       avg(price) AS mean_price
FROM merge_enriched_events
GROUP BY dt
