WITH scores AS (
    -- include: valid_scores
), observations AS (
    SELECT model_name AS series, planet_probability AS x, 50 AS bins FROM scores
)
SELECT series AS model_name, * EXCLUDE (series) FROM (
    -- include: equal_width_bins
)
