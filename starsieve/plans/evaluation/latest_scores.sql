-- Each model's last valid score per object.
SELECT * FROM prediction_log
WHERE planet_probability BETWEEN 0 AND 1 AND NOT isnan(planet_probability)
QUALIFY row_number() OVER (PARTITION BY object_id, model_name ORDER BY scored_at DESC, score_id DESC) = 1
