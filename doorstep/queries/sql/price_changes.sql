WITH settings AS (
    SELECT *, lag(price) OVER (PARTITION BY anonymized_listing_id ORDER BY valid_from) AS old_price
    FROM listing_history
    WHERE price > 0
    QUALIFY old_price IS NULL OR old_price != price
)
SELECT anonymized_listing_id, valid_from AS changed_on, old_price, price AS new_price, price / old_price AS price_ratio,
       (valid_from - lag(valid_from) OVER (PARTITION BY anonymized_listing_id ORDER BY valid_from))::INT
           AS days_at_old_price
FROM settings
QUALIFY old_price IS NOT NULL
