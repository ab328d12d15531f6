SELECT dataset_source, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS source_pct,
       count(*) FILTER (keyword_label = 1) AS positives, count(*) FILTER (keyword_label = 0) AS negatives,
       count(*) FILTER (keyword_label IS NULL) AS unlabelled, negatives / nullif(positives, 0) AS imbalance_ratio
FROM (
    -- include: label_catalog_rows
) GROUP BY dataset_source
