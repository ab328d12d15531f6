-- What the advice on each table rests on, without its wording.
WITH cells AS (
    -- include: table_cells
), tables AS (
    -- include: table_quality_summary
), per_column AS (
    SELECT table_name, column_name, kind, 100 * (count(*) - count(cell)) / count(*) AS missing_pct,
           count(DISTINCT cell) AS different
    FROM cells GROUP BY ALL
), findings (table_name, advice_type, column_name, severity, figure) AS (
    SELECT table_name, 'high_missing_data', column_name, 'high', missing_pct FROM per_column WHERE missing_pct > 50
    UNION ALL SELECT table_name, 'moderate_missing_data', column_name, 'medium', missing_pct FROM per_column
              WHERE missing_pct > 20 AND missing_pct <= 50
    UNION ALL SELECT table_name, 'high_cardinality', column_name, NULL, different FROM per_column
              WHERE kind = 'VARCHAR' AND different > 50
    UNION ALL SELECT table_name, 'high_duplicates', '', 'medium', duplicate_pct FROM tables WHERE duplicate_pct > 10
    UNION ALL SELECT table_name, 'scaling', '', NULL, numeric_columns FROM tables WHERE numeric_columns > 0
    UNION ALL SELECT table_name, 'feature_interactions', '', NULL, numeric_columns FROM tables WHERE numeric_columns > 1
    UNION ALL SELECT table_name, 'large_dataset', '', NULL, row_count FROM tables WHERE row_count > 10000
    UNION ALL SELECT table_name, 'small_dataset', '', NULL, row_count FROM tables WHERE row_count < 1000
    UNION ALL SELECT table_name, 'dataset_overview', '', NULL, column_count FROM tables
    UNION ALL SELECT table_name, 'completeness', '', NULL, completeness_pct FROM tables
)
SELECT * FROM findings WHERE table_name <> 'prediction_log'
