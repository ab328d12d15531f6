SELECT upload_id, count(*) AS total, count(*) FILTER (prediction = 1) AS planets,
       count(*) FILTER (prediction = 0) AS non_planets, 100 * planets / total AS planet_pct,
       count(*) FILTER (confidence_level = 'HIGH') AS high_confidence
FROM (
    -- include: score_uploads
) GROUP BY upload_id
