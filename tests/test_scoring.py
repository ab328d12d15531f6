import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from starsieve.domain.features import FEATURES
from starsieve.functions.arrow import from_matrix
from starsieve.models.isolation import with_anomaly_score
from starsieve.plans.scoring.own_files import score_own_rows
from tests.brute_force import best_model_verdicts
from tests.helpers import (
    assert_same_rows,
    roc_auc,
    to_pandas,
)


def test_file_and_single_observation_produce_same_scores(spark, tiny, tmp_path):
    (tmp_path / "mine.csv").write_text(
        "note,pl_orbper,koi_period,planet_radius\nfirst,99,3.5,1.2\nsecond,99,n/a,x\n"
    )
    features = pd.DataFrame(
        {"orbital_period": [3.5, None], "planet_radius": [1.2, None]}, [1, 2]
    )
    expected = list(
        best_model_verdicts(features.reindex(columns=FEATURES), tiny).itertuples()
    )
    assert_same_rows(
        score_own_rows(spark, tiny, file=str(tmp_path / "mine.csv")), expected
    )
    assert_same_rows(
        score_own_rows(spark, tiny, observation='{"koi_period": 3.5, "pl_rade": 1.2}'),
        expected[:1],
    )


def test_injected_anomalies_have_highest_scores(spark):
    vectors = np.random.default_rng(13).normal(size=(3_000, 5))
    vectors[:10] += 8
    vectors[2_000:] = 0
    df = spark.createDataFrame(
        pa.table({"id": np.arange(3_000), "vector": from_matrix(vectors)})
    )
    scores = (
        to_pandas(with_anomaly_score(df, "id"))
        .set_index("id")
        .anomaly_score.sort_index()
    )
    assert set(scores.nlargest(10).index) == set(range(10))
    assert (
        to_pandas(with_anomaly_score(df.repartition(3), "id"))
        .set_index("id")
        .anomaly_score.sort_index()
        .equals(scores)
    )
