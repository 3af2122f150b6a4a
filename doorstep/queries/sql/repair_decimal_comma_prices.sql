WITH prices AS (
    SELECT anonymized_listing_id, price AS raw_price, regexp_replace(price, '[^0-9.,]', '', 'g') AS amount
    FROM raw_listings
)
SELECT anonymized_listing_id, raw_price,
       try_cast(replace(amount, ',', '') AS DOUBLE) AS default_price,
       CASE WHEN regexp_full_match(amount, '(\d+|\d{1,3}(\.\d{3})+),\d\d?')
            THEN try_cast(replace(replace(amount, '.', ''), ',', '.') AS DOUBLE) ELSE default_price END AS price,
       price IS NOT NULL AND price IS DISTINCT FROM default_price AS repaired
FROM prices
