SELECT dt, count(*) AS n_events FROM clean_events WHERE dt IS NOT NULL GROUP BY dt ORDER BY dt LIMIT 150
