SELECT dt, count(*) AS n_events FROM prepare_events WHERE dt BETWEEN DATE '2024-02-01' AND DATE '2024-03-01' GROUP BY dt
