WITH scores AS (
    -- include: valid_scores
)
SELECT DISTINCT model_name, planet_probability,
       count(*) OVER (PARTITION BY model_name, planet_probability) AS score_count,
       count(*) OVER ascending AS cumulative_count, cume_dist() OVER ascending AS cumulative_share
FROM scores WINDOW ascending AS (PARTITION BY model_name ORDER BY planet_probability)
