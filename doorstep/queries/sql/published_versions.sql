SELECT anonymized_listing_id, status, dt, updated_at, price FROM typed_versions WHERE status NOT IN ('DRAFT', 'BLOCKED')
