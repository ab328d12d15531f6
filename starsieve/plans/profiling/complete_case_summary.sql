SELECT column_name, count(*) AS row_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75,
       max(x) AS max_value
FROM (
    -- include: complete_koi_cases
) GROUP BY ALL
