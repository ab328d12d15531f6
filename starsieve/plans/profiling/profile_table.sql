WITH cells AS (
    -- include: table_cells
), koi AS (
    SELECT * FROM cells WHERE table_name = 'koi_catalog'
), counts AS (
    SELECT column_name, kind <> 'VARCHAR' AS is_numeric, count(cell) AS non_null_count,
           count(*) - count(cell) AS null_count, 100 * (count(*) - count(cell)) / count(*) AS missing_pct,
           count(DISTINCT if(kind = 'DOUBLE' AND cell = '-0.0', '0.0', cell)) AS unique_count
    FROM koi GROUP BY ALL
), numbers AS (
    SELECT column_name, try_cast(cell AS DOUBLE) AS x FROM koi WHERE kind <> 'VARCHAR' AND isfinite(x)
), figures AS (
    SELECT column_name, count(*)::DOUBLE AS n, min(x) AS min_value, max(x) AS max_value, favg(x) AS mean,
           stddev_samp(x) AS std, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q75
    FROM numbers GROUP BY ALL
), shapes AS (
    SELECT column_name,
           CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0
                ELSE n / (n - 1) / (n - 2) * sum(pow((x - mean) / std, 3)) END AS skewness,
           CASE WHEN n < 4 THEN NULL WHEN min_value = max_value THEN 0
                ELSE (n * (n + 1) / (n - 1) * sum(pow((x - mean) / std, 4)) - 3 * (n - 1) * (n - 1))
                     / (n - 2) / (n - 3) END AS kurtosis,
           count(*) FILTER (x = 0) AS zeros_count, count(*) FILTER (x < 0) AS negative_count,
           count(*) FILTER (
               n > 4 AND q75 > q25 AND x NOT BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25)
           ) AS outliers_iqr
    FROM numbers JOIN figures USING (column_name) GROUP BY column_name, n, min_value, max_value
)
SELECT * EXCLUDE (n) FROM counts LEFT JOIN figures USING (column_name) LEFT JOIN shapes USING (column_name)
