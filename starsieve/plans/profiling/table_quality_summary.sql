WITH cells AS (
    -- include: table_cells
), distinct_rows (table_name, different) AS (
    SELECT 'koi_catalog', count(*) FROM (
        SELECT DISTINCT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR IN ('nan', '-nan'), NULL, COLUMNS(*))
        FROM (SELECT * EXCLUDE (source_row) FROM koi_catalog)
    )
    UNION ALL
    SELECT 'toi_catalog', count(*) FROM (
        SELECT DISTINCT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR IN ('nan', '-nan'), NULL, COLUMNS(*))
        FROM (SELECT * EXCLUDE (source_row) FROM toi_catalog)
    )
    UNION ALL
    SELECT 'k2_catalog', count(*) FROM (
        SELECT DISTINCT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR IN ('nan', '-nan'), NULL, COLUMNS(*))
        FROM (SELECT * EXCLUDE (source_row) FROM k2_catalog)
    )
    UNION ALL
    SELECT 'uploaded_signals', count(*) FROM (
        SELECT DISTINCT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR IN ('nan', '-nan'), NULL, COLUMNS(*))
        FROM uploaded_signals
    )
    UNION ALL
    SELECT 'prediction_log', count(*) FROM (
        SELECT DISTINCT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR IN ('nan', '-nan'), NULL, COLUMNS(*))
        FROM prediction_log
    )
), per_column AS (
    SELECT table_name, column_name, kind, count(*) AS n, count(*) - count(cell) AS missing FROM cells GROUP BY ALL
)
SELECT table_name, n AS row_count, count(*)::INT AS column_count,
       count(*) FILTER (kind IN ('INTEGER', 'BIGINT', 'DOUBLE'))::INT AS numeric_columns,
       count(*) FILTER (kind = 'VARCHAR')::INT AS text_columns,
       count(*) FILTER (kind = 'TIMESTAMP')::INT AS time_columns,
       sum(missing)::BIGINT AS missing_cells, 100 * (1 - sum(missing) / sum(n)) AS completeness_pct,
       n - different AS duplicate_rows, 100 * (n - different) / n AS duplicate_pct
FROM per_column JOIN distinct_rows USING (table_name) GROUP BY table_name, n, different
