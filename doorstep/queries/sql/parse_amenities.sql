SELECT anonymized_listing_id, amenities, well_formed FROM typed_versions
