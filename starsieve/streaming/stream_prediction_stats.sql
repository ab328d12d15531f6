WITH scores AS (
    -- include: valid_scores
)
SELECT model_name, count(*) AS total_predictions,
       count(*) FILTER (planet_probability > 0.5) AS planet_predictions,
       count(*) FILTER (planet_probability <= 0.5) AS non_planet_predictions,
       100 * planet_predictions / total_predictions AS planet_pct, max(scored_at) AS last_scored_at
FROM scores GROUP BY model_name
