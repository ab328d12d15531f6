WITH latest AS (
    -- include: latest_scores
), verdicts AS (
    SELECT object_id, model_name, (planet_probability > 0.5)::INT AS planet FROM latest
), pairs AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_objects,
           avg((a.planet = b.planet)::INT) AS agreement,
           avg(a.planet) * avg(b.planet) + (1 - avg(a.planet)) * (1 - avg(b.planet)) AS chance
    FROM verdicts a JOIN verdicts b ON a.object_id = b.object_id AND a.model_name < b.model_name GROUP BY ALL
)
SELECT * EXCLUDE (chance), (agreement - chance) / nullif(1 - chance, 0) AS kappa FROM pairs
