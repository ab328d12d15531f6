import numpy as np
import pandas as pd
import pytest
from starsieve.plans.preparation.features import physics_features, polynomial_features
from tests.helpers import to_pandas, write_tables

ROW_KEY = ["dataset_source", "source_row"]


def test_feature_is_derived_only_when_input_columns_exist(spark, tmp_path, out):
    signals = {
        "signal_id": [1, 2, 3, 4],
        "planet_radius": [1.5, 4.0, np.inf, 2.0],
        "stellar_radius": [1.0, 2.0, 1.0, -1e-10],
    }
    features = to_pandas(
        physics_features(
            spark, write_tables(tmp_path, training_signals=signals), out.path
        )
    )
    assert list(features) == [
        "signal_id",
        "radius_ratio_calc",
        *(f"size_category_{size}" for size in ("earth", "super", "neptune")),
    ]
    assert features.filter(like="size").to_numpy().tolist() == [
        [1, 0, 0],
        [0, 1, 0],
        [0, 0, 0],
        [0, 1, 0],
    ]
    assert (
        out.latest("physics_coverage").read_json("non_null_pct.json")[
            "radius_ratio_calc"
        ]
        == 50
    )


def test_polynomial_term_names_are_saved(spark, tiny, out):
    terms = (
        polynomial_features(spark, tiny, out.path, interactions_only=True).first().terms
    )
    assert (
        len(terms)
        == len(out.latest("polynomial_terms").read_json("terms.json")["terms"])
        == 19 + 171
    )
