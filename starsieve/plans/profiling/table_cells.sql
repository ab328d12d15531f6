-- One row per cell of the profiled tables: its column's type, and its text, which is null for null and NaN.
WITH typed AS (
    SELECT 'koi_catalog' AS table_name, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM koi_catalog) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'toi_catalog' AS table_name, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM toi_catalog) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'k2_catalog' AS table_name, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM k2_catalog) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'uploaded_signals' AS table_name, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM uploaded_signals) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'prediction_log' AS table_name, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM prediction_log) ON COLUMNS(*)
    )
)
SELECT table_name, name AS column_name, value[1] AS kind,
       if(kind = 'DOUBLE' AND value[2] IN ('nan', '-nan'), NULL, value[2]) AS cell
FROM typed WHERE name <> 'source_row'
