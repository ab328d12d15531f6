import numpy as np

from starsieve.models.ensembles import STACKING_FOLDS, fit_blend
from starsieve.models.examples import Examples
from starsieve.models.mllib_trees import RandomForest
from tests.test_training import make_experiment


def test_fold_training_does_not_recompute_vector_conversion(spark, monkeypatch, capsys):
    fold_dfs = []
    original_for_mllib = Examples.for_mllib

    def spy_for_mllib(examples, class_weights):
        fold_dfs.append(df := original_for_mllib(examples, class_weights))
        return df

    monkeypatch.setattr(Examples, "for_mllib", spy_for_mllib)
    experiment = make_experiment(
        spark, x=np.arange(100.0), is_confirmed=np.arange(100) // 50
    )
    assert (
        fit_blend(
            {"forest": RandomForest(trees=2, max_depth=1)}, experiment.train, "id"
        ).weights[0]
        > 1
    )
    for df in fold_dfs:
        df.explain()
    assert len(fold_dfs) == STACKING_FOLDS and "UDF" not in capsys.readouterr().out
