from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from starsieve.operators.bounded import local_table
from starsieve.operators.correlation import compute_correlations
from starsieve.operators.describing import (
    describe_texts,
    describe_times,
    compute_histograms,
    profile_columns,
)
from starsieve.plans.profiling.columns import (
    preview_rows,
    profile_approx,
    profile_table,
)
from starsieve.plans.profiling.features import (
    complete_case_summary,
    top_correlated_pairs,
)
from starsieve.plans.profiling.tables import advise_on_tables, table_quality_summary
from tests.helpers import (
    assert_same_rows,
    mask_non_finite,
    read_arrow,
    read_pandas,
    run_sql,
    to_pandas,
    write_tables,
)


def test_profile_matches_pandas_for_sparse_constant_and_offset_columns(spark):
    pdf = pd.DataFrame(
        {
            "offset": 1e12 + np.array([0, 1, 1, 2, 3, 40.0]),
            "constant": [-2.0] * 6,
            "one": [5.0] + [np.nan] * 5,
            "three": [0.0, -0.0, 7.0, np.inf, np.nan, np.nan],
            "four": [1.0, 1.0, 2.0, 900.0, np.nan, np.nan],
        }
    )
    profile = (
        to_pandas(profile_columns(spark.createDataFrame(pdf)))
        .set_index("column_name")
        .loc[list(pdf)]
    )
    values = mask_non_finite(pdf)
    shifted = values - values.min()
    expected_stats = {
        "mean": values.mean(),
        "std": shifted.std(),
        "q25": values.quantile(0.25),
        "skewness": shifted.skew(),
        "kurtosis": shifted.kurt(),
    }
    for stat, expected in expected_stats.items():
        np.testing.assert_allclose(profile[stat], expected, rtol=1e-12)
    assert profile.unique_count.tolist() == pdf.nunique().tolist()
    assert profile.outliers_iqr.tolist() == [1, 0, 0, 0, 0]


def test_profiles_requested_columns_of_file(spark, tmp_path):
    (tmp_path / "night log.csv").write_text(
        "id,mag.v,`note`\n9007199254740992,1.5,a\n9007199254740993,NA,b\n"
    )
    profile_df = profile_table(
        spark, str(tmp_path), "night log.csv", "mag.v , nothing,id"
    )
    assert_same_rows(
        profile_df.select("column_name", "null_count", "unique_count"),
        [("mag.v", 1, 1), ("id", 0, 2)],
    )
    assert profile_table(spark, str(tmp_path), "night log.csv", "nothing").count() == 3
    assert (
        profile_table(spark, str(tmp_path), "night log.csv", "`note`").first().mean
        is None
    )
    with pytest.raises(ValueError, match="unsupported"):
        profile_table(spark, str(tmp_path), "night log.txt")


def test_approximate_profile_is_within_error_bounds(spark, large):
    catalog = read_pandas(large, "koi_catalog").drop(columns="source_row")
    profile = profile_approx(spark, large).collect()
    assert sorted(row.column_name for row in profile) == sorted(catalog)
    for row in profile:
        values = catalog[row.column_name]
        assert row.non_null_count == values.count()
        assert abs(row.unique_estimate - values.nunique()) <= max(
            0.05 * values.nunique(), 2
        )
        values = values[np.isfinite(values)] if values.dtype != object else values[:0]
        for probability, estimate in zip((0.25, 0.5, 0.75), row[3:]):
            assert (
                estimate is None
                if values.empty
                else (values < estimate).mean() - 0.01
                <= probability
                <= (values <= estimate).mean() + 0.01
            )


def test_string_length_is_measured_in_code_points(spark):
    df = local_table(
        spark,
        [("", None), ("  \t", None), ("\U0001f680", None), (None, None)],
        "text string, blank string",
    )
    assert_same_rows(
        describe_texts(df),
        [("text", 3, 4 / 3, 0, 3, 1, 2, "", 1), ("blank", 0, 0.0, 0, 0, 0, 0, None, 0)],
    )


def test_time_span_counts_whole_days_across_dst_transition(spark):
    first = datetime(2025, 3, 8, 23)
    last = datetime(2025, 3, 10, 22, 59, 59, 999_999)
    df = local_table(
        spark,
        [(first, None), (last, None), (last, None)],
        "seen timestamp_ntz, never timestamp_ntz",
    )
    assert_same_rows(
        describe_times(df),
        [("seen", 3, 0, 2, first, last, 1), ("never", 0, 3, 0, None, None, None)],
    )


def test_histogram_range_is_centred_on_constant_series(spark):
    df = local_table(
        spark,
        [("flat", 3.0), ("flat", 3.0), ("ends", 0.0), ("ends", 1.0)],
        "series string, value double",
    )
    expected = [
        ("flat", 0, 2.5, 3.0, 0),
        ("flat", 1, 3.0, 3.5, 2),
        ("ends", 0, 0.0, 0.5, 1),
        ("ends", 1, 0.5, 1.0, 1),
    ]
    assert_same_rows(compute_histograms(df, "series", 2), expected)


@pytest.mark.parametrize("partitions", [1, 5])
def test_correlation_is_numerically_stable_and_null_for_zero_variance(
    spark, partitions
):
    rng = np.random.default_rng(7)
    x = rng.normal(size=25_000)
    is_late = np.arange(25_000) >= 15_000
    pdf = pd.DataFrame(
        {
            "x": x,
            "offset": 1e9 + x + rng.normal(size=25_000),
            "late": np.where(is_late, rng.normal(size=25_000) - x, np.inf),
            "flat_when_late": np.where(is_late, 0.1, x),
            "far_when_late": np.where(is_late, 1e9 + x, x),
            "early": np.where(is_late, np.nan, x),
        }
    )
    for a, b, row_count, actual in compute_correlations(
        spark.createDataFrame(pdf).repartition(partitions), list(pdf)
    ).collect():
        pair = mask_non_finite(pdf[[a, b]]).dropna()
        assert row_count == len(pair)
        assert actual == (
            pytest.approx(np.corrcoef((pair - pair.iloc[0]).T)[0, 1], abs=1e-7)
            if pair.nunique().min() > 1
            else None
        )


def test_full_correlation_matrix_is_published(spark, tiny, out):
    top_correlated_pairs(spark, tiny, out.path)
    assert out.latest("correlation_matrix").read_table("pairs").count() == 17 * 16 // 2


@pytest.mark.parametrize("tables", ["tiny", "large"])
def test_table_findings_match_expected_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        advise_on_tables(spark, data_dir).drop("suggestion"),
        run_sql(data_dir, "table_findings"),
    )


def test_empty_table_has_null_percentages(spark, tiny, tmp_path):
    data_dir = write_tables(
        tmp_path, koi_catalog=read_arrow(tiny, "koi_catalog").slice(0, 0)
    )
    assert_same_rows(
        table_quality_summary(spark, data_dir, ["koi_catalog"]),
        [("koi_catalog", 0, 62, 54, 8, 0, 0, None, 0, None)],
    )
    assert profile_table(spark, data_dir).where("unique_count = 0").count() == 62
    assert (
        complete_case_summary(spark, data_dir).isEmpty()
        and top_correlated_pairs(spark, data_dir).isEmpty()
    )


def test_preview_returns_head_tail_and_random_sample(spark, odd, tmp_path):
    catalog = read_pandas(odd, "koi_catalog").set_index("source_row").sort_index()
    preview = to_pandas(
        preview_rows(
            spark,
            odd,
            columns="kepoi_name, koi_disposition ,no_such_column,koi_comment",
        )
    )
    sections = {
        name: group.sort_values("place") for name, group in preview.groupby("section")
    }
    assert sections["head"].source_row.tolist() == catalog.index[:50].tolist()
    assert sections["tail"].source_row.tolist() == catalog.index[-5:].tolist()
    assert (
        sections["random"].source_row.nunique() == 10
        and sections["random"].source_row.is_monotonic_increasing
    )
    expected = catalog.loc[
        preview.source_row, ["kepoi_name", "koi_disposition", "koi_comment"]
    ].fillna("NULL")
    assert preview.iloc[:, 3:].to_numpy().tolist() == expected.to_numpy().tolist()

    small_data_dir = write_tables(
        tmp_path, koi_catalog=read_arrow(odd, "koi_catalog").slice(0, 10)
    )
    assert to_pandas(
        preview_rows(spark, small_data_dir)
    ).section.value_counts().to_dict() == {"head": 10, "tail": 5}


def test_published_overview_includes_size_in_bytes(spark, tmp_path, out):
    (tmp_path / "log.csv").write_text("a,b\n1,x\n")
    table_quality_summary(spark, str(tmp_path), ["log.csv"], out.path)
    (overview,) = out.latest("table_overview").read_json("tables.json")
    assert (overview["row_count"], overview["size_bytes"]) == (1, 8)
