WITH instants (table_name, column_name, instant) AS (
    SELECT 'toi_catalog', 'toi_created', toi_created FROM toi_catalog
    UNION ALL SELECT 'toi_catalog', 'rowupdate', rowupdate FROM toi_catalog
    UNION ALL SELECT 'landed_files', 'landed_at', landed_at FROM landed_files
    UNION ALL SELECT 'uploaded_signals', 'sent_at', sent_at FROM uploaded_signals
    UNION ALL SELECT 'prediction_log', 'scored_at', scored_at FROM prediction_log
)
SELECT table_name, column_name, count(instant) AS non_null_count, count(*) - count(instant) AS null_count,
       count(DISTINCT instant) AS unique_count, min(instant) AS min_date, max(instant) AS max_date,
       (epoch_us(max(instant)) - epoch_us(min(instant))) // 86400000000 AS date_range_days
FROM instants GROUP BY ALL
