-- The labelled rows of `scores` at and above each distinct probability.
SELECT eval_set, model_name, threshold, positives, negatives,
       (sum(positives) OVER descending)::BIGINT AS tp,
       (sum(negatives) OVER descending)::BIGINT AS fp,
       (sum(positives) OVER whole)::BIGINT AS all_positives,
       (sum(negatives) OVER whole)::BIGINT AS all_negatives
FROM (
    SELECT eval_set, model_name, planet_probability AS threshold,
           count(*) FILTER (is_confirmed = 1) AS positives, count(*) FILTER (is_confirmed = 0) AS negatives
    FROM scores WHERE is_confirmed IN (0, 1) GROUP BY ALL
)
WINDOW whole AS (PARTITION BY eval_set, model_name),
       descending AS (PARTITION BY eval_set, model_name ORDER BY threshold DESC)
