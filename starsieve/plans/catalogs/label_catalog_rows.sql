WITH dispositions (dataset_source, source_row, d, is_planet) AS (
    SELECT 'koi', source_row, upper(koi_disposition), upper(koi_disposition) = 'CONFIRMED' FROM koi_catalog
    UNION ALL SELECT 'toi', source_row, upper(tfopwg_disp), upper(tfopwg_disp) = 'CONFIRMED' FROM toi_catalog
    UNION ALL SELECT 'k2', source_row, upper(disposition), default_flag = 1 FROM k2_catalog
)
SELECT dataset_source, source_row,
       CASE WHEN d = 'CONFIRMED' THEN 1
            WHEN d IN ('FALSE POSITIVE', 'REFUTED') OR contains(d, 'FP') THEN 0 END AS certain_label,
       CASE WHEN regexp_matches(d, 'CONFIRMED|CP|KP') THEN 1
            WHEN regexp_matches(d, 'FALSE POSITIVE|FP|REFUTED') THEN 0 END AS keyword_label,
       if(is_planet, 1, 0) AS holdout_label,
       CASE d WHEN 'FALSE POSITIVE' THEN 0 WHEN 'CANDIDATE' THEN 1 WHEN 'CONFIRMED' THEN 2 END AS three_class_label
FROM dispositions
