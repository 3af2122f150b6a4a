SELECT * FROM (
    SELECT anonymized_session_id, unnest(listing_ids) AS from_id, unnest(listing_ids[2:]) AS to_id
    FROM session_sequences
)
WHERE from_id != to_id
