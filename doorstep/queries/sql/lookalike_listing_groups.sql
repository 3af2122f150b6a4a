WITH RECURSIVE links AS MATERIALIZED (
    SELECT base_id, recommended_id FROM listing_pairs
    WHERE base_cep = cep AND cep != '' AND base_area = stated_area AND round(similarity_score, 9) >= 0.85
),
reaches(id, other_id) AS (
    SELECT anonymized_listing_id, anonymized_listing_id FROM current_listings
    UNION
    SELECT id, recommended_id FROM reaches JOIN links ON base_id = other_id
)
SELECT id AS anonymized_listing_id, min(other_id) AS group_id, count(*) AS group_size FROM reaches GROUP BY id
