WITH cells AS (
    -- include: signal_cells
), verdicts AS (
    SELECT feature_name,
           CASE WHEN count(x) * 5 < count(*) THEN 'high_missing' WHEN count(DISTINCT x) <= 1 THEN 'constant'
                ELSE 'keep' END AS verdict
    FROM cells GROUP BY ALL
)
SELECT dataset_source, feature_name, count(x) AS present_rows, 100 * count(x) / count(*) AS present_pct,
       (sum((count(x) > 0)::INT) OVER (PARTITION BY dataset_source))::INT AS available_features, verdict
FROM cells JOIN training_signals USING (signal_id) JOIN verdicts USING (feature_name)
GROUP BY dataset_source, feature_name, verdict
