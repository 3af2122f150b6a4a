-- Every listing version, typed and normalized. The greatest recency is the newest version.
WITH texts AS (SELECT nullif(COLUMNS(*), '') FROM raw_listings),
time_parts AS (
    SELECT texts AS raw, list_value(*COLUMNS(*)) AS cells,
           regexp_extract(COLUMNS(['created_at', 'updated_at']),
               '^[\s\v]*(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):\d\d:\d\d)(\.\d+)?'
               || '(?:Z| UTC|([+-])(\d\d):(\d\d))?)?[\s\v]*$',
               ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes'])
    FROM texts
),
timed AS (
    SELECT raw, cells, list_transform([created_at, updated_at], lambda part:
        try_cast(trim(part.day || ' ' || part.clock || left(part.fraction, 7)) AS TIMESTAMP)
        - to_minutes(coalesce(60 * try_cast(part.sign || part.hours AS INT)
                              + try_cast(part.sign || part.minutes AS INT), 0))
    ) AS instants, raw.*
    FROM time_parts
)
SELECT anonymized_listing_id, status, unit_type, description, raw,
       try_cast(regexp_extract(dt, '^[\s\v]*(\d{4}-\d\d-\d\d)[\s\v]*$', 1) AS DATE) AS dt,
       instants[1] AS created_at,
       instants[2] AS updated_at,
       regexp_replace(trim(lower(COLUMNS(['state', 'city', 'neighborhood'])), ' '), '[\s\v]+', ' ', 'g'),
       regexp_replace(zip_code, '[^0-9]', '', 'g') AS cep,
       try_cast(regexp_replace(COLUMNS(['price', 'usable_areas', 'total_areas', 'ceiling_height']),
                               '[^0-9.]', '', 'g') AS DOUBLE),
       try_cast(trunc(try_cast(regexp_extract(COLUMNS(['bathrooms', 'bedrooms', 'suites', 'parking_spaces', 'floors']),
                                              '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+))[\s\v]*$', 1) AS DOUBLE)) AS INT),
       coalesce(regexp_full_match(amenities,
           '[\s\v]*\[[\s\v]*((''[^'']*''|"[^"]*")[\s\v]*(,[\s\v]*(''[^'']*''|"[^"]*")[\s\v]*)*)?\][\s\v]*'
       ), false) AS well_formed,
       CASE WHEN well_formed THEN list_sort(list_distinct(list_transform(
           regexp_extract_all(timed.amenities, '''[^'']*''|"[^"]*"'), lambda item: substr(item, 2, length(item) - 2))))
       ELSE [] END AS amenities,
       row_number() OVER (ORDER BY instants[2] NULLS FIRST, [coalesce(cell, '') FOR cell IN cells]) AS recency
FROM timed
