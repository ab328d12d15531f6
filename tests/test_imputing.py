import numpy as np
import pandas as pd
import pytest

from starsieve.domain.features import FEATURES
from starsieve.plans.preparation.imputing import (
    impute_by_family,
    impute_median_approx,
    impute_neighbours_approx,
    transform_new_rows,
)
from starsieve.sources.tables import read_signals
from tests.brute_force import (
    PLANETARY_FEATURES,
    PLANETARY_MEASURES,
    compute_distances,
    average_by_inverse_distance,
    to_feature_frame,
    impute,
    nearest,
)
from tests.helpers import read_pandas, to_pandas, write_tables


@pytest.fixture(scope="module")
def awkward(tiny, tmp_path_factory) -> str:
    """Write data with an all-null feature, infinities, zero-distance neighbours and a feature no upload has."""
    signals = read_pandas(tiny, "training_signals")
    uploads = read_pandas(tiny, "uploaded_signals")
    signals["inclination"] = np.nan
    signals.loc[::7, ["transit_depth", "stellar_mass", "planet_radius_err1"]] = np.inf
    signals.loc[[1, 2, 3], list(FEATURES)] = signals.loc[4, list(FEATURES)].to_numpy(
        float
    )
    signals.loc[[1, 2], "planet_radius"] = np.nan, 99.0
    uploads["equilibrium_temp"] = -np.inf
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        training_signals=signals,
        uploaded_signals=uploads,
    )


def read_training_features(data_dir: str) -> pd.DataFrame:
    return to_feature_frame(read_pandas(data_dir, "training_signals"), "signal_id")


@pytest.mark.parametrize("tables", ["odd", "awkward"])
def test_family_imputation_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    training = read_training_features(data_dir)
    actual = (
        to_pandas(impute_by_family(spark, data_dir)).set_index("signal_id").sort_index()
    )
    pd.testing.assert_frame_equal(actual, impute(training, training), rtol=1e-10)


@pytest.mark.parametrize("tables", ["odd", "awkward"])
def test_new_rows_are_imputed_and_scaled_using_only_training_data(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    training = read_training_features(data_dir)
    uploads = to_feature_frame(read_pandas(data_dir, "uploaded_signals"), "request_id")
    imputed_training = impute(training, training)
    expected = impute(uploads, training)
    expected.loc[:, uploads.isna().all()] = 0.0
    expected = (expected - imputed_training.min()) / (
        imputed_training.max() - imputed_training.min()
    ).replace(0, 1)
    actual = (
        to_pandas(transform_new_rows(spark, data_dir))
        .set_index("request_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-9)


def test_approximate_neighbours_are_within_twice_exact_distance(spark, odd):
    training = read_training_features(odd)[PLANETARY_FEATURES]
    imputations = impute_neighbours_approx(spark, odd).collect()
    assert len(imputations) == training[PLANETARY_MEASURES].isna().sum().sum()
    for row in imputations:
        query = training.loc[row.signal_id].to_numpy()
        donors = training.dropna(subset=row.feature_name)
        exact = nearest(query, donors, 5)
        assert row.donor_count == len(set(row.donor_ids)) == len(exact)
        if exact.empty:
            assert row.filled_value == pytest.approx(donors[row.feature_name].mean())
            continue
        distances = pd.Series(
            compute_distances(query, np.ascontiguousarray(donors.loc[row.donor_ids])),
            row.donor_ids,
        )
        assert (
            distances.is_monotonic_increasing
            and distances.iloc[-1] <= 2 * exact.iloc[-1]
        )
        assert row.filled_value == pytest.approx(
            average_by_inverse_distance(distances, donors[row.feature_name])
        )


def test_approximate_medians_are_within_rank_error_and_applied_to_output(
    spark, large, out
):
    training = read_training_features(large)
    report = to_pandas(impute_median_approx(spark, large, out.path)).set_index(
        "feature_name"
    )
    assert report.present_rows.equals(training.count()) and report.filled_rows.equals(
        training.isna().sum()
    )
    assert (training.lt(report.fill_value).sum() <= 0.501 * training.count()).all()
    assert (training.gt(report.fill_value).sum() <= 0.501 * training.count()).all()
    version = out.latest("median_filled")
    assert version.read_json("fill_values.json") == report.fill_value.to_dict()
    assert to_feature_frame(
        to_pandas(version.read_table("signals")), "signal_id"
    ).equals(training.fillna(report.fill_value))
