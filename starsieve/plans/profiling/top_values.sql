WITH cells AS (
    -- include: table_cells
)
SELECT table_name, column_name,
       (row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, cell))::INT AS place,
       cell AS text_value, count(*) AS row_count
FROM cells WHERE table_name LIKE '%catalog' AND kind = 'VARCHAR' AND cell IS NOT NULL
GROUP BY table_name, column_name, cell QUALIFY place <= 10
