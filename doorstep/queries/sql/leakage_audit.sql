SELECT event_date, count(*) AS n_events, count(*) FILTER (listing_snapshot_date IS NULL) AS n_no_snapshot,
       count(*) FILTER (latest.dt > event_date) AS n_future,
       count(*) FILTER (latest.price != e.price) AS n_price_differs,
       avg(abs(latest.price - e.price)) AS mean_price_gap
FROM point_in_time_events e JOIN current_listings latest USING (anonymized_listing_id)
WHERE event_date IS NOT NULL
GROUP BY event_date
