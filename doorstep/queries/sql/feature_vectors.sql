WITH vocabulary AS (
    SELECT list_sort(list_distinct(list(unit_type))) AS unit_types, list_sort(list_distinct(list(state))) AS states,
           list_sort(list_distinct(flatten(list(amenities)))) AS all_amenities
    FROM current_listings
)
SELECT id AS anonymized_listing_id,
       [coalesce((price - min(price) OVER ()) / price_range, 0),
        coalesce((usable_areas - min(usable_areas) OVER ()) / usable_areas_range, 0),
        coalesce((bedrooms - min(bedrooms) OVER ()) / bedrooms_range, 0),
        coalesce((bathrooms - min(bathrooms) OVER ()) / bathrooms_range, 0)]
       || [if(slot = unit_type, 1, 0)::DOUBLE FOR slot IN unit_types]
       || [if(slot = state, 1, 0)::DOUBLE FOR slot IN states]
       || [if(list_contains(amenities, slot), 1, 0)::DOUBLE FOR slot IN all_amenities] AS features
FROM listing_features, vocabulary
