WITH scores AS (
    -- include: valid_scores
), points AS (
    -- include: operating_points
)
SELECT eval_set, model_name, threshold, tp, fp, tp / all_positives AS recall,
       fp / all_negatives AS false_positive_rate, tp / (tp + fp) AS "precision",
       all_positives / (all_positives + all_negatives) AS baseline
FROM points WHERE all_positives > 0 AND all_negatives > 0
