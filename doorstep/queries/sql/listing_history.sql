SELECT anonymized_listing_id, dt AS valid_from,
       lead(dt) OVER (PARTITION BY anonymized_listing_id ORDER BY dt) AS valid_to,
       price, usable_areas, bedrooms, unit_type
FROM (
    SELECT * FROM typed_versions
    WHERE status = 'ACTIVE' AND anonymized_listing_id IS NOT NULL AND dt IS NOT NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY anonymized_listing_id, dt)
)
