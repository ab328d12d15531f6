WITH leaderboard AS (
    -- include: model_leaderboard
)
SELECT eval_set, model_name, metric, value, max(value) OVER (PARTITION BY eval_set, metric) - value AS behind_best
FROM leaderboard UNPIVOT (value FOR metric IN (accuracy, "precision", recall, f1, roc_auc, average_precision))
