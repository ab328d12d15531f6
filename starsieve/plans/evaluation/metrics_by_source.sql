WITH scores AS (
    -- include: valid_scores
)
SELECT eval_set, model_name, coalesce(dataset_source, 'unknown') AS dataset_source,
       count(*) AS labelled_rows, sum(is_confirmed)::BIGINT AS positives,
       avg(((planet_probability >= 0.5) = (is_confirmed = 1))::INT) AS accuracy,
       coalesce(avg(is_confirmed) FILTER (planet_probability >= 0.5), 0) AS "precision",
       coalesce(avg((planet_probability >= 0.5)::INT) FILTER (is_confirmed = 1), 0) AS recall
FROM scores WHERE is_confirmed IN (0, 1) GROUP BY ALL
