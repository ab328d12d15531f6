WITH cells AS (
    -- include: signal_cells
), uploads AS (
    -- include: finite_uploads
), training AS (
    SELECT feature_name, avg(x) AS train_mean, stddev_samp(x) AS train_std, min(x) AS lo, max(x) AS hi
    FROM cells GROUP BY ALL
)
SELECT feature_name, train_mean, train_std, avg(x) AS upload_mean,
       abs(upload_mean - train_mean) / nullif(train_std, 0) AS shift, coalesce(shift > 0.1, false) AS drift_alert,
       count(*) FILTER (x < lo OR x > hi) AS outside_range
FROM (SELECT * FROM uploads UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(* EXCLUDE (signal_id)))))
JOIN training USING (feature_name) GROUP BY feature_name, train_mean, train_std
