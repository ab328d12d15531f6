WITH cells AS (
    -- include: table_cells
), commonest AS (
    -- include: top_values
), k2 AS (
    SELECT column_name, kind, count(*) AS n, count(cell) AS present, count(DISTINCT cell) AS different
    FROM cells WHERE table_name = 'k2_catalog' GROUP BY ALL
), header AS (
    SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE k2_catalog)
), categorical AS (
    SELECT arg_min(column_name, place) AS column_name
    FROM k2 JOIN header USING (column_name) WHERE kind = 'VARCHAR' AND different <= 20
)
SELECT 'size' AS panel, 'rows' AS item, NULL AS column_name, max(n)::DOUBLE AS amount FROM k2
UNION ALL SELECT 'size', 'columns', NULL, count(*) FROM k2
UNION ALL SELECT 'size', 'completeness', NULL, 100 * sum(present) / sum(n) FROM k2
UNION ALL SELECT 'types', CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' ELSE 'integer' END,
                 NULL, count(*) FROM k2 GROUP BY 2
UNION ALL (SELECT 'missing', column_name, NULL, 100 * (n - present) / n FROM k2 WHERE present < n
           ORDER BY present, column_name LIMIT 10)
UNION ALL SELECT 'top_values', text_value, column_name, row_count FROM commonest JOIN categorical USING (column_name)
          WHERE table_name = 'k2_catalog'
