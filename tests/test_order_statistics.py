"""Test running totals, quantiles and size-guarded joins, including code paths used only for large data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starsieve.operators import bounded, quantiles
from starsieve.operators.bounded import broadcast_if_small, collect_bounded, local_table
from starsieve.operators.cumulative import with_group_rank, with_running_totals
from starsieve.operators.joins import lookup_join, salted_join
from starsieve.operators.quantiles import exact_medians, group_quantiles
from tests.helpers import assert_same_rows, to_pandas


@pytest.mark.parametrize("slices", [None, 1, 7])
def test_running_totals_match_cumulative_sum(spark, slices):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "key": rng.choice(list("aaab"), 500),
            "x": rng.permutation(500),
            "n": rng.integers(0, 9, 500),
        }
    )
    actual = to_pandas(
        with_running_totals(
            spark.createDataFrame(pdf), ["key"], [F.desc("x")], ["n"], slices
        )
    )
    actual = actual.sort_values("x", ascending=False)
    assert len(actual) == 500
    assert actual.running_n.equals(actual.groupby("key").n.cumsum())
    assert actual.total_n.equals(actual.groupby("key").n.transform("sum"))


def test_strings_are_ranked_in_code_point_order(spark):
    texts = ["b", "B", "", " a", "é", "\U0001f680", "～"]
    actual = (
        with_group_rank(local_table(spark, zip(texts), "text string"), [], ["text"])
        .orderBy("place")
        .collect()
    )
    assert [row.text for row in actual] == sorted(texts)


@pytest.mark.parametrize("values_per_task", [quantiles.VALUES_PER_TASK, 200])
def test_quantiles_are_exact_for_all_group_sizes(spark, monkeypatch, values_per_task):
    monkeypatch.setattr(quantiles, "VALUES_PER_TASK", values_per_task)
    rng = np.random.default_rng(2)
    groups = {
        size: rng.lognormal(0, 3, size)
        for size in (1, 2, 3, 4, 100, 101, 1_071, 1_072, 30_000, 120_001)
    }
    groups[-1] = np.concatenate([np.zeros(40_000), rng.normal(size=60_000).round(2)])
    pdf = pd.concat(
        pd.DataFrame({"key": key, "value": values}) for key, values in groups.items()
    )
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    actual = group_quantiles(
        spark.createDataFrame(pdf).repartition(5), ["key"], probabilities
    )
    for key, values in groups.items():
        np.testing.assert_allclose(
            actual[key,], np.quantile(values, probabilities), rtol=1e-14
        )


@pytest.mark.parametrize("partitions", [2, 40])
def test_column_quantiles_are_exact_when_sketching_small_sample(
    spark, monkeypatch, partitions
):
    sketch_counts = []
    monkeypatch.setattr(
        quantiles,
        "for_sketching",
        lambda values: sketch_counts.append(values.count()) or values,
    )
    rng, size = np.random.default_rng(3), 90_001
    pdf = pd.DataFrame(
        {"skewed": rng.lognormal(0, 3, size), "ascending": np.arange(size) / 7}
    )
    pdf["tied"] = rng.integers(0, 3, size).astype(float)
    for non_null_count in (1, 2, 17, 600, 30_000):
        pdf[f"only_{non_null_count}"] = pdf.skewed.where(
            rng.permutation(size) < non_null_count
        )
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartitionByRange(
        partitions, "ascending"
    )
    for name, actual in quantiles.column_quantiles(
        df, df.columns, probabilities
    ).items():
        np.testing.assert_allclose(
            actual, np.nanquantile(pdf[name], probabilities), rtol=1e-14
        )
    assert 0 < sum(sketch_counts) < pdf.count().sum() / 10


def test_medians_ignore_non_finite_and_non_numeric_values(spark):
    rows = [
        (1.0, None, "1"),
        (2.0, np.nan, " 4 "),
        (3.0, np.inf, "4.2d"),
        (10.0, None, "inf"),
        (np.inf, -np.inf, None),
    ]
    df = local_table(spark, rows, "even double, `no.value` double, text string")
    assert exact_medians(df, df.columns) == {"even": 2.5, "no.value": 0.0, "text": 2.5}
    assert exact_medians(df.limit(0), ["even"]) == {"even": 0.0}


def test_broadcast_and_collect_enforce_size_limits(spark, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", 10)
    assert broadcast_if_small(spark.range(10)).count() == 10
    assert broadcast_if_small(spark.range(11)) is None
    assert (
        broadcast_if_small(spark.range(1).select(F.repeat(F.lit("x"), 2_000))) is None
    )
    with pytest.raises(ValueError, match="at most 3 models"):
        collect_bounded(spark.range(4), "models", 3)


@pytest.mark.parametrize("join", [salted_join, lookup_join])
def test_joins_preserve_rows_with_hot_or_null_keys(spark, join):
    df = spark.range(3_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS key"
    )
    names_by_key = {-1: "hot", None: "null", 2: "cold", 7: "unused"}
    joined_df = join(
        df,
        local_table(spark, names_by_key.items(), "key bigint, name string"),
        ["key"],
        "id",
    )
    assert_same_rows(
        joined_df,
        [(row.id, row.key, names_by_key.get(row.key)) for row in df.collect()],
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(300_000).selectExpr("id", "if(id % 3 = 0, 1, id) AS key")
    joined_df = salted_join(
        df,
        session.range(300_000).selectExpr("id AS key", "-id AS value"),
        ["key"],
        "id",
    )
    per_partition = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("value") == -F.col("key")))
        .collect()
    )
    partition_sizes = [size for _, size in per_partition]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 1.5 * 300_000 / 8


def test_medians_cover_all_columns_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "COLUMNS_PER_PASS", 2)
    wide_df = spark.range(4).selectExpr("id AS a", "NULL AS b", "10 * id AS c")
    assert exact_medians(wide_df, wide_df.columns) == {"a": 1.5, "b": 0, "c": 15}
