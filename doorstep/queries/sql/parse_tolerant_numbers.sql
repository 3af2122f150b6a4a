WITH cleaned AS (
    SELECT anonymized_listing_id,
           nullif(replace(regexp_replace(COLUMNS(['price', 'bedrooms', 'bathrooms', 'floors', 'ceiling_height']),
                                         '[\s\v]', '', 'g'), ',', '.'), '')
    FROM raw_listings
),
parsed AS (
    SELECT anonymized_listing_id, price AS price_text,
           list_transform([bedrooms, bathrooms, floors, ceiling_height], lambda value:
               CASE WHEN regexp_full_match(value, '[+-]?\d*\.?\d+')
                    THEN greatest(-2147483648, least(2147483647, round(try_cast(value AS DOUBLE))))::INT END) AS ints,
           list_transform([price, floors], lambda value:
               CASE WHEN regexp_full_match(value, '[+-]?\d+') THEN try_cast(value AS BIGINT) END) AS wholes
    FROM cleaned
)
SELECT anonymized_listing_id, price_text, ints[1] AS bedrooms, ints[2] AS bathrooms, ints[3] AS floors,
       ints[4] AS ceiling_height, wholes[1] AS price_whole, wholes[2] AS floors_whole
FROM parsed
