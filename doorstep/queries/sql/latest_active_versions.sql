SELECT * FROM typed_versions
WHERE status = 'ACTIVE' AND anonymized_listing_id IS NOT NULL
QUALIFY recency = max(recency) OVER (PARTITION BY anonymized_listing_id)
