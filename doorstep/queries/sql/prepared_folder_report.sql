WITH enriched AS MATERIALIZED (SELECT * FROM merge_enriched_events),
nulls AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (dt))) FROM enriched WHERE dt = DATE '2024-03-01'
)
SELECT 'rows' AS section, 'listings' AS item, count(*) AS figure FROM prepare_listings
UNION ALL SELECT 'rows', 'listing_key_map', count(*) FROM listing_key_map
UNION ALL SELECT 'rows', 'events', count(*) FROM prepare_events
UNION ALL SELECT 'rows', 'enriched', count(*) FROM enriched
UNION ALL SELECT 'distinct', 'listing_id', count(DISTINCT listing_id) FROM enriched
UNION ALL SELECT 'distinct', 'user_id', count(DISTINCT user_id) FROM enriched
UNION ALL SELECT 'distinct', 'session_id', count(DISTINCT session_id) FROM enriched
UNION ALL
SELECT 'daily', CAST(dt AS VARCHAR), count(*) FROM enriched
WHERE dt BETWEEN DATE '2024-02-01' AND DATE '2024-03-01'
GROUP BY dt
UNION ALL SELECT 'day_nulls', item, figure FROM nulls UNPIVOT (figure FOR item IN (COLUMNS(*)))
UNION ALL
SELECT 'lookup', anonymized_listing_id, listing_id_numeric FROM prepare_listings
WHERE anonymized_listing_id IN (SELECT anonymized_listing_id FROM lookup_listing)
