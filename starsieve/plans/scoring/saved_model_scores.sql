-- Every saved model's probability for each row of `signals`, by walking its trees node by node.
WITH RECURSIVE physics AS (
    -- include: physics_of_signals
), cells AS (
    UNPIVOT (SELECT * FROM signals JOIN physics USING (signal_id))
    ON COLUMNS(* EXCLUDE (signal_id))::DOUBLE INTO NAME feature_name VALUE x
), scaled AS (
    SELECT signal_id, feature_name,
           (coalesce(x, fill_value) - train_min) / if(train_max = train_min, 1, train_max - train_min) AS x
    FROM (SELECT signal_id, unnest((SELECT list(feature_name) FROM saved_features)) AS feature_name FROM signals)
    JOIN saved_features USING (feature_name) LEFT JOIN cells USING (signal_id, feature_name)
), walk AS (
    SELECT signal_id, unnest((SELECT list(DISTINCT root_id) FROM saved_trees)) AS node_id FROM signals
    UNION ALL
    SELECT signal_id, if(x <= threshold, left_id, right_id)
    FROM walk JOIN saved_trees USING (node_id) JOIN scaled USING (signal_id, feature_name) WHERE NOT is_leaf
)
SELECT signal_id, model_name, avg(planet_share) AS planet_probability
FROM walk JOIN saved_trees USING (node_id) WHERE is_leaf GROUP BY ALL
