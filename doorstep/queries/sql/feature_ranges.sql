WITH names AS (
    SELECT unnest(['price', 'usable_areas', 'total_areas', 'bathrooms', 'bedrooms', 'suites', 'parking_spaces'])
               AS feature
),
cells AS (
    SELECT feature, amount::DOUBLE AS amount FROM current_listings
    UNPIVOT INCLUDE NULLS (amount FOR feature
        IN (price, usable_areas, total_areas, bathrooms, bedrooms, suites, parking_spaces))
),
extremes AS (
    SELECT feature, min(coalesce(amount, 0)) AS min_value, max(coalesce(amount, 0)) AS max_value,
           count(*) FILTER (amount IS NULL) AS n_missing
    FROM cells
    GROUP BY feature
)
SELECT feature, min_value, max_value, max_value - min_value AS value_range, coalesce(n_missing, 0) AS n_zero_filled
FROM names LEFT JOIN extremes USING (feature)
