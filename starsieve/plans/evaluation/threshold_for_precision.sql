WITH scores AS (
    -- include: valid_scores
), points AS (
    -- include: operating_points
)
SELECT eval_set, model_name, threshold, tp / (tp + fp) AS "precision", tp / all_positives AS recall,
       2 * tp / (tp + fp + all_positives) AS f1
FROM points WHERE all_positives > 0
QUALIFY row_number() OVER (PARTITION BY eval_set, model_name ORDER BY abs(tp / (tp + fp) - 0.75), threshold) = 1
