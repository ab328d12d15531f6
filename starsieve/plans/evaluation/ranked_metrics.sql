-- All metrics of `scores` per evaluation set and model, ranked by F1.
WITH points AS (
    -- include: operating_points
), counts AS (
    SELECT eval_set, model_name,
           sum(if(threshold < 0.5, negatives, 0))::BIGINT AS tn,
           sum(if(threshold >= 0.5, negatives, 0))::BIGINT AS fp,
           sum(if(threshold < 0.5, positives, 0))::BIGINT AS fn,
           sum(if(threshold >= 0.5, positives, 0))::BIGINT AS tp,
           sum(if(all_positives * all_negatives = 0, 0,
                  positives * (all_negatives - points.fp + negatives / 2) / all_positives / all_negatives)) AS roc_auc,
           sum(if(all_positives * all_negatives = 0, 0,
                  positives / all_positives * points.tp / (points.tp + points.fp))) AS average_precision
    FROM points GROUP BY ALL
), rates AS (
    SELECT eval_set, model_name, tn, fp, fn, tp,
           (tp + tn) / (tn + fp + fn + tp) AS accuracy,
           tp / greatest(tp + fp, 1) AS "precision",
           tp / greatest(tp + fn, 1) AS recall,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
           roc_auc, average_precision
    FROM counts
)
SELECT *, (row_number() OVER (PARTITION BY eval_set ORDER BY f1 DESC, model_name))::INT AS f1_rank FROM rates
