WITH cases AS (
    -- include: complete_koi_cases
), pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, corr(a.x, b.x) AS correlation
    FROM cases a JOIN cases b ON a.source_row = b.source_row AND a.column_name < b.column_name
    GROUP BY ALL HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
)
SELECT (row_number() OVER (ORDER BY abs(correlation) DESC, column_a, column_b))::INT AS place, * FROM pairs
QUALIFY place <= 10
