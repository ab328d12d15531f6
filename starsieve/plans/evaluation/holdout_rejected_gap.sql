WITH leaderboard AS (
    -- include: model_leaderboard
), best AS (
    SELECT * FROM leaderboard UNPIVOT (value FOR metric IN (f1, "precision", recall)) WHERE f1_rank = 1
)
SELECT metric, good.model_name AS good_model, bad.model_name AS bad_model, good.value AS good_value,
       bad.value AS bad_value, good.value - bad.value AS difference,
       100 * (good.value - bad.value) / nullif(good.value, 0) AS drop_pct
FROM best good JOIN best bad USING (metric)
WHERE good.eval_set = 'good' AND bad.eval_set = 'bad'
