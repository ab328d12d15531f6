-- What the best saved model says about each row of `signals`.
SELECT signal_id, planet_probability, (planet_probability > 0.5)::INT AS prediction,
       if(planet_probability > 0.5, 'PLANET', 'NON-PLANET') AS prediction_class,
       if(planet_probability > 0.8, 'HIGH', if(planet_probability > 0.6, 'MEDIUM', 'LOW')) AS confidence_level
FROM (
    -- include: saved_model_scores
) WHERE model_name = 'best_model'
