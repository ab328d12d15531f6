WITH scores AS (
    -- include: valid_scores
), classed AS (
    SELECT model_name, (planet_probability > 0.5)::INT AS prediction, planet_probability AS p FROM scores
), boxes AS (
    SELECT model_name, prediction,
           quantile_cont(p, 0.25) AS q25, quantile_cont(p, 0.5) AS median, quantile_cont(p, 0.75) AS q75
    FROM classed GROUP BY ALL
), fenced AS (
    SELECT *, p BETWEEN q25 - 1.5 * (q75 - q25) - 1e-12 AND q75 + 1.5 * (q75 - q25) + 1e-12 AS inside
    FROM classed JOIN boxes USING (model_name, prediction)
)
SELECT model_name, prediction, count(*) AS score_count, q25, median, q75,
       least(min(p) FILTER (inside), q25) AS lower_whisker, greatest(max(p) FILTER (inside), q75) AS upper_whisker,
       count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY model_name, prediction, q25, median, q75
