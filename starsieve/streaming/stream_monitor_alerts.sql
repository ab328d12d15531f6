WITH scores AS (
    -- include: valid_scores
), days AS (
    SELECT model_name, scored_at::DATE AS score_date, count(*) AS labelled_rows,
           avg(is_confirmed) FILTER (planet_probability >= 0.5) AS "precision",
           avg((planet_probability >= 0.5)::INT) FILTER (is_confirmed = 0) AS false_positive_rate,
           avg((planet_probability < 0.5)::INT) FILTER (is_confirmed = 1) AS false_negative_rate,
           avg(is_confirmed) FILTER (planet_probability > 0.8) AS high_confidence_precision,
           count(*) FILTER (is_confirmed = 1 AND planet_probability < 0.3) AS low_confidence_misses
    FROM scores WHERE is_confirmed IN (0, 1) GROUP BY ALL
)
SELECT *, coalesce("precision" < 0.7, false) AS precision_alert,
       coalesce(false_positive_rate > 0.15, false) AS false_positive_alert
FROM days
