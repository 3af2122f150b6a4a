WITH visits AS (
    SELECT epoch_ms((epoch_ms(collector_ts) // 21600000 - back) * 21600000) AS window_start, anonymized_listing_id,
           count(*) AS n_events
    FROM clean_events, range(4) slides(back)
    WHERE anonymized_listing_id IS NOT NULL AND collector_ts IS NOT NULL AND is_bot IS NOT TRUE
    GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY n_events DESC, anonymized_listing_id))::INT AS trend_rank,
       anonymized_listing_id, n_events
FROM visits
QUALIFY trend_rank <= 10
