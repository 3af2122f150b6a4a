WITH distances AS (
    SELECT a.anonymized_listing_id AS base_id, b.anonymized_listing_id AS nearby_id,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                   * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
           ))) AS distance_km
    FROM geocode_with_fallback a JOIN geocode_with_fallback b
        ON b.latitude BETWEEN a.latitude - 0.02 AND a.latitude + 0.02
)
SELECT base_id, (row_number() OVER (PARTITION BY base_id ORDER BY round(distance_km, 6), nearby_id))::INT
           AS distance_rank,
       nearby_id, distance_km
FROM distances
WHERE base_id != nearby_id AND distance_km <= 2
QUALIFY distance_rank <= 10
