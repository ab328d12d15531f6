WITH leaderboard AS (
    -- include: model_leaderboard
), ranked AS (
    SELECT test.model_name, train.roc_auc AS train_roc_auc, test.roc_auc AS test_roc_auc,
           train.roc_auc - test.roc_auc AS overfitting_score,
           (row_number() OVER (ORDER BY round(test.roc_auc, 12) DESC, test.model_name))::INT AS auc_rank
    FROM leaderboard test
    LEFT JOIN leaderboard train ON train.model_name = test.model_name AND train.eval_set = 'train'
    WHERE test.eval_set = 'test'
)
SELECT *, auc_rank = 1 AS is_best, auc_rank <= 4 AS in_ensemble,
       avg(test_roc_auc) OVER () AS mean_test_auc, stddev_pop(test_roc_auc) OVER () AS std_test_auc
FROM ranked
