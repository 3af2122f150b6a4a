-- Every event, standardized. The written listing id is kept beside the trimmed one.
SELECT nullif(trim(COLUMNS(['anonymized_listing_id', 'anonymized_user_id', 'anonymized_anonymous_id']), ' '), ''),
       nullif(COLUMNS(['anonymized_session_id', 'event_type', 'collector_timestamp', 'platform']), ''),
       e.anonymized_listing_id AS written_listing_id,
       try_cast(regexp_extract(e.dt, '^[\s\v]*(\d{4}-\d\d-\d\d)[\s\v]*$', 1) AS DATE) AS delivered_on,
       delivered_on AS dt,
       try_cast(regexp_extract(e.event_date, '^[\s\v]*(\d{4}-\d\d-\d\d)[\s\v]*$', 1) AS DATE) AS event_date,
       epoch_ms(try_cast(regexp_extract(e.collector_timestamp, '^[\s\v]*(\d{1,14})(\.\d*)?[\s\v]*$', 1) AS BIGINT))
           AS collector_ts,
       coalesce(collector_ts, delivered_on::TIMESTAMP) AS event_ts,
       CASE WHEN lower(trim(e.is_bot, ' ')) IN ('true', '1') THEN true
            WHEN lower(trim(e.is_bot, ' ')) IN ('false', '0') THEN false END AS is_bot,
       e AS raw
FROM raw_events e
