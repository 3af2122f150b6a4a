SELECT CASE grouping(state, city, neighborhood) WHEN 0 THEN 'neighborhood' WHEN 1 THEN 'city' WHEN 3 THEN 'state'
            ELSE 'all' END AS grain,
       state, city, neighborhood, count(*) AS n_listings, median(price) AS median_price,
       median(price / usable_areas) AS median_price_per_m2
FROM current_listings
WHERE (state || city || neighborhood) IS NOT NULL AND price > 0 AND usable_areas > 0
GROUP BY ROLLUP (state, city, neighborhood)
HAVING count(*) > 0
