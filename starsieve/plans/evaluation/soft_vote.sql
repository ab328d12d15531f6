WITH latest AS (
    -- include: latest_scores
), ranking AS (
    -- include: select_top_models
), voters AS (
    SELECT model_name FROM ranking WHERE in_ensemble
)
SELECT object_id, avg(latest.planet_probability) AS planet_probability,
       (round(avg(latest.planet_probability), 12) > 0.5)::INT AS prediction
FROM latest JOIN voters USING (model_name)
GROUP BY object_id HAVING count(*) = (SELECT count(*) FROM voters)
