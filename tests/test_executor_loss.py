"""Test that results are unchanged after losing an executor's shuffle files and cached blocks."""

import pytest

from starsieve.jobs import all_jobs
from tests.helpers import assert_same_rows


def simulate_executor_loss(spark) -> None:
    """Drop cached blocks and shuffle map outputs, as the scheduler does when an executor is lost."""
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("name", ["smote_oversample", "kfold_grouped"])
def test_recomputes_same_result_from_checkpoint_dir(spark, small, name):
    result_df = all_jobs()[name](spark, small)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), expected)
