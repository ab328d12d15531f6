WITH scores AS (
    -- include: valid_scores
)
SELECT * FROM (
    -- include: ranked_metrics
)
