SELECT c.*, CASE WHEN stored.anonymized_listing_id IS NULL THEN 'inserted'
                 WHEN c.dt < DATE '2024-03-01' THEN 'unchanged' ELSE 'updated' END AS outcome
FROM catalog_summary c
LEFT JOIN (
    SELECT DISTINCT anonymized_listing_id FROM typed_versions WHERE status = 'ACTIVE' AND dt < DATE '2024-03-01'
) stored USING (anonymized_listing_id)
