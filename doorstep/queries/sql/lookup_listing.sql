SELECT anonymized_listing_id, status, dt, updated_at, price, usable_areas, bedrooms
FROM typed_versions
WHERE anonymized_listing_id = '1058412A7EE7FA3F8932BD4E72E110F73B99247A38A50271F6F86711AD24EDD2'
