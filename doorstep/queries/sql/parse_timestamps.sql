WITH texts AS (
    SELECT 'created_at' AS column_name, created_at AS raw_text FROM raw_listings
    UNION ALL
    SELECT 'updated_at', updated_at FROM raw_listings
),
readings AS (
    SELECT raw.created_at AS raw_text, created_at AS instant FROM typed_versions
    UNION
    SELECT raw.updated_at, updated_at FROM typed_versions
)
SELECT column_name, raw_text,
       CASE WHEN regexp_matches(raw_text, '^\d{4}-\d\d-\d\d') THEN instant END AS strict_ts,
       coalesce(strict_ts, CASE
           WHEN regexp_full_match(raw_text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(raw_text, '%d/%m/%Y')
           WHEN regexp_full_match(raw_text, '\d{10}(\.\d+)?')
               THEN make_timestamp(try_cast(left(raw_text, 10) || rpad(substr(raw_text, 12), 6, '0') AS BIGINT))
           WHEN regexp_full_match(raw_text, '\d{13}') THEN epoch_ms(try_cast(raw_text AS BIGINT))
       END) AS lenient_ts
FROM texts LEFT JOIN readings USING (raw_text)
