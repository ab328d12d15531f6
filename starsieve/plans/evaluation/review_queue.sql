SELECT object_id, model_name, score_id, planet_probability, scored_at FROM (
    -- include: latest_scores
) WHERE planet_probability > 0.45 AND planet_probability < 0.55
