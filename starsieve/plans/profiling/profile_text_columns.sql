WITH cells AS (
    -- include: table_cells
), commonest AS (
    -- include: top_values
)
SELECT table_name, column_name, count(cell) AS non_null_count, coalesce(avg(length(cell)), 0) AS avg_length,
       coalesce(min(length(cell)), 0)::INT AS min_length, coalesce(max(length(cell)), 0)::INT AS max_length,
       count(*) FILTER (cell = '') AS empty_strings,
       count(*) FILTER (regexp_full_match(cell, '[\t-\r\x{85}\p{Z}]*')) AS whitespace_only,
       any_value(text_value) AS most_frequent, coalesce(any_value(row_count), 0) AS most_frequent_count
FROM cells LEFT JOIN (SELECT * FROM commonest WHERE place = 1) USING (table_name, column_name)
WHERE table_name LIKE '%catalog' AND kind = 'VARCHAR' GROUP BY ALL
