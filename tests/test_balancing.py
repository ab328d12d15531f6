import numpy as np
import pandas as pd
import pytest

from starsieve.plans.preparation.balancing import (
    balance_by_source,
    borderline_positives,
    smote_oversample,
)
from tests.brute_force import to_feature_frame, median_filled, nearest
from tests.helpers import (
    assert_same_rows,
    read_pandas,
    to_sorted_rows,
    to_pandas,
    write_tables,
)


class Signals:
    def __init__(self, data_dir: str):
        table = read_pandas(data_dir, "training_signals")
        self.features = median_filled(to_feature_frame(table, "signal_id"))
        table = table.set_index("signal_id").sort_index()
        self.label = table.is_confirmed
        self.source = table.dataset_source

    def nearest_others(
        self, signal_id: int, candidate_mask: pd.Series, k: int
    ) -> pd.Index:
        return nearest(
            self.features.loc[signal_id],
            self.features[candidate_mask].drop(signal_id),
            k,
        ).index

    def zone(self, signal_id: int) -> tuple[int, str]:
        labels = self.label[
            self.nearest_others(signal_id, self.source == self.source[signal_id], 10)
        ]
        num_negatives = int((labels == 0).sum())
        return num_negatives, (
            "noise"
            if not labels.any()
            else "danger" if labels.mean() <= 0.5 else "safe"
        )

    def assert_drawn_between_neighbours(
        self, samples: pd.DataFrame, candidate_mask: pd.Series, k: int
    ) -> None:
        assert sorted(samples.synthetic_no) == list(range(1, len(samples) + 1))
        assert (
            samples.gap.between(0, 1, "left").all()
            and candidate_mask[samples.base_id].all()
        )
        for base, neighbour_ids in samples.groupby("base_id").neighbour_id:
            assert set(neighbour_ids) <= set(
                self.nearest_others(base, candidate_mask, k)
            )
        base, neighbour = (
            self.features.loc[ids].to_numpy()
            for ids in (samples.base_id, samples.neighbour_id)
        )
        np.testing.assert_allclose(
            np.stack(samples.features),
            base + samples[["gap"]].to_numpy() * (neighbour - base),
        )


def write_relabelled_signals(input_dir, output_dir, labels, sources="koi") -> str:
    signals = read_pandas(input_dir, "training_signals").head(len(labels))
    return write_tables(
        output_dir,
        training_signals=signals.assign(
            is_confirmed=np.int32(labels), dataset_source=sources
        ),
    )


def test_smote_balances_classes_by_interpolating_nearest_neighbours(
    spark, odd, tmp_path
):
    signals = Signals(odd)
    result = smote_oversample(spark, odd)
    samples = to_pandas(result)
    positives = signals.label == 1
    assert (
        len(samples) == (~positives).sum() - positives.sum()
        and (samples.is_confirmed == 1).all()
    )
    signals.assert_drawn_between_neighbours(samples, positives, 5)
    assert (
        abs(samples.gap.mean() - 0.5) < 0.05
        and samples.base_id.nunique() > 0.8 * positives.sum()
    )

    reordered_dir = write_tables(
        tmp_path, training_signals=read_pandas(odd, "training_signals")[::-1]
    )
    assert to_sorted_rows(smote_oversample(spark, reordered_dir)) == to_sorted_rows(
        result
    )


@pytest.mark.parametrize(
    ("labels", "made"),
    [
        ([1] * 9 + [0] * 2, [0] * 7),
        ([0] * 9 + [1], []),
        ([0] * 5, []),
        ([0, 1] * 3, []),
    ],
)
def test_smote_requires_two_minority_class_samples(spark, tiny, tmp_path, labels, made):
    assert [
        row.is_confirmed
        for row in smote_oversample(
            spark, write_relabelled_signals(tiny, tmp_path, labels)
        ).collect()
    ] == made


def test_borderline_zones_match_brute_force(spark, odd):
    signals = Signals(odd)
    expected = [
        (signal, signals.source[signal], *signals.zone(signal))
        for signal in signals.label.index[signals.label == 1]
    ]
    assert_same_rows(borderline_positives(spark, odd), expected)


def test_positive_without_same_source_neighbours_is_noise(spark, tiny, tmp_path):
    data_dir = write_relabelled_signals(
        tiny, tmp_path, [1, 1, 1, 0], ["toi", "k2", "k2", "k2"]
    )
    zones = borderline_positives(spark, data_dir).drop("signal_id")
    assert_same_rows(
        zones, [("toi", 0, "noise"), ("k2", 1, "danger"), ("k2", 1, "danger")]
    )


def test_each_source_is_oversampled_according_to_its_class_imbalance(spark, odd, out):
    signals = Signals(odd)
    samples = to_pandas(balance_by_source(spark, odd, out.path))
    assert set(zip(samples.dataset_source, samples.strategy)) == {
        ("k2", "plain"),
        ("toi", "borderline"),
    }
    for source, ratio_tenths, k in (("k2", 5, 5), ("toi", 3, 3)):
        in_source = signals.source == source
        source_samples = samples[samples.dataset_source == source]
        positives = in_source & (signals.label == 1)
        assert (
            len(source_samples)
            == (in_source & ~positives).sum() * ratio_tenths // 10 - positives.sum()
        )
        signals.assert_drawn_between_neighbours(source_samples, positives, k)
    assert {
        signals.zone(base)[1]
        for base in set(samples.base_id[samples.strategy == "borderline"])
    } == {"danger"}
    output_df = out.latest("balanced_signals").read_table("signals")
    assert output_df.where("is_confirmed = 1").count() == signals.label.sum() + len(
        samples
    )


def test_balanced_sources_get_no_synthetic_rows(spark, tiny, tmp_path):
    assert balance_by_source(
        spark, write_relabelled_signals(tiny, tmp_path, [0] * 10 + [1] * 2)
    ).isEmpty()
