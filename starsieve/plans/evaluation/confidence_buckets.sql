WITH scores AS (
    -- include: valid_scores
)
SELECT model_name, count(*) AS total_scores, avg(p) AS mean_probability,
       count(*) FILTER (p > 0.8) AS high_planet,
       count(*) FILTER (p > 0.6 AND p <= 0.8) AS medium_planet,
       count(*) FILTER (p >= 0.4 AND p <= 0.6) AS uncertain,
       count(*) FILTER (p >= 0.2 AND p < 0.4) AS medium_non_planet,
       count(*) FILTER (p < 0.2) AS high_non_planet,
       count(*) FILTER (p > 0.4 AND p < 0.6) AS low_confidence
FROM (SELECT model_name, planet_probability AS p FROM scores) GROUP BY ALL
