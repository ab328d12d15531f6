"""Test physical plan properties that affect scalability but are not visible in job results."""

import re

import pytest

from starsieve.jobs import all_jobs
from starsieve.operators.splits import three_way_split
from starsieve.sources import tables
from tests.helpers import get_physical_plan


@pytest.fixture
def plan_of(spark, tiny, monkeypatch):
    # Set the size threshold to zero so every table uses the large-table read path.
    monkeypatch.setattr(tables, "MAX_SPREAD_BYTES", 0)
    return lambda name: get_physical_plan(all_jobs()[name](spark, tiny))


@pytest.mark.parametrize(
    "name",
    [
        *(
            "validate_landed_files",
            "parse_landed_files",
            "profile_landed_files",
            "label_landed_files",
        ),
        *(
            "physics_features",
            "signal_quality_features",
            "polynomial_features",
            "class_weights",
            "kfold_stratified",
        ),
    ],
)
def test_row_level_jobs_do_not_shuffle(plan_of, name):
    assert not re.search(r"\bExchange", plan_of(name))


def test_split_does_not_shuffle_or_sort(spark, tiny):
    split_df = three_way_split(
        tables.read_signals(spark, tiny), "signal_id", "is_confirmed"
    )
    assert not re.search(r"\b(Exchange|Sort)\b", get_physical_plan(split_df))


@pytest.mark.parametrize(
    "name", ["review_queue", "soft_vote", "top_values", "discover_catalog_files"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_landed_file_is_parsed_once(plan_of):
    plan = plan_of("profile_landed_files")
    assert plan.count("ArrowEvalPython") == 1 and plan.count("regexp_extract_all") == 2
