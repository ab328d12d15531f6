WITH scores AS (
    -- include: valid_scores
)
SELECT score_id, (p > 0.5)::INT AS prediction, greatest(p, 1 - p) AS confidence_score,
       1 - confidence_score AS uncertainty_score,
       if(confidence_score > 0.8, 'HIGH', if(confidence_score > 0.6, 'MEDIUM', 'LOW')) AS class_confidence,
       if(p > 0.8, 'HIGH', if(p > 0.6, 'MEDIUM', 'LOW')) AS planet_confidence,
       CASE WHEN p = 0 THEN NULL WHEN p <= 0.3 THEN 'Strong Candidate' WHEN p <= 0.5 THEN 'Likely Candidate'
            WHEN p <= 0.7 THEN 'Uncertain' WHEN p <= 0.85 THEN 'Likely Confirmed' ELSE 'Strong Confirmed' END AS tier
FROM (SELECT score_id, planet_probability AS p FROM scores)
