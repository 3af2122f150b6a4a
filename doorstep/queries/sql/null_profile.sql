WITH cells AS (
    SELECT 'raw_events' AS table_name, * FROM raw_events UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_listings', * FROM raw_listings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name, count(cells.column_name) AS n_rows, n_rows - count(cell) AS n_null,
       count(*) FILTER (trim(cell, ' ') = '') AS n_blank
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('raw_events', 'raw_listings')
GROUP BY table_name, column_name
