WITH cells AS (
    -- include: signal_cells
), pairs AS (
    SELECT a.feature_name AS feature_a, b.feature_name AS feature_b,
           if(b.x IS NULL, NULL, a.x) AS x, if(a.x IS NULL, NULL, b.x) AS y
    FROM cells a JOIN cells b ON a.signal_id = b.signal_id AND a.feature_name < b.feature_name
)
SELECT feature_a, feature_b, count(x) AS pair_rows,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs GROUP BY ALL
