WITH in_force AS (
    SELECT days.day::DATE AS offer_date, v.*
    FROM generate_series(DATE '2024-02-01', DATE '2024-03-01', INTERVAL 1 DAY) days(day)
    JOIN typed_versions v ON v.dt <= days.day AND v.anonymized_listing_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY days.day, anonymized_listing_id ORDER BY dt DESC, recency DESC) = 1
)
SELECT offer_date, state, count(*) AS n_listings, avg(price) AS mean_price
FROM in_force
WHERE status = 'ACTIVE'
GROUP BY ALL
