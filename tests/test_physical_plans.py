"""Tests that queries use physical plans that scale to large, skewed tables."""

import re

import pytest

from habitscore.operators.checkins import visit_features
from habitscore.plans import door_log, intake, sequence_inputs, splits, tree_inputs
from habitscore.sources.tables import read_table
from tests.support.compare import get_executed_plan


@pytest.fixture(autouse=True)
def as_if_large(configure, small_pieces):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def extract_shuffle_keys(plan):
    """Return the partition key columns of each hash shuffle in a physical plan."""
    return [
        re.findall(r"(\w+)#\d+", keys)
        for keys in re.findall(r"\bExchange hashpartitioning\((.*?), \d+\)", plan)
    ]


def test_predicate_pushdown_and_column_pruning(spark, odd_dir):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema",
        get_executed_plan(intake.tuning_extract(spark, odd_dir)),
    )[1]
    assert (
        "LessThanOrEqual(visit_date,2024-01-28T00:00)" in pushed_filters
        and "In(gym_id, [1,2,3])" in pushed_filters
    )
    assert "note" not in get_executed_plan(
        door_log.moving_training_minutes(spark, odd_dir)
    )
    assert "gender" not in get_executed_plan(tree_inputs.lag_features(spark, odd_dir))


@pytest.mark.parametrize(
    "query", [tree_inputs.client_snapshots, sequence_inputs.tuning_examples]
)
def test_recent_visits_are_limited_before_single_shuffle(spark, odd_dir, query):
    plan = get_executed_plan(query(spark, odd_dir))
    assert extract_shuffle_keys(plan) == [["client_id"]]
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "query", [tree_inputs.tree_feature_matrix, sequence_inputs.training_sequences]
)
def test_lags_and_leads_use_single_scan_shuffle_and_sort(spark, odd_dir, query):
    plan = get_executed_plan(query(spark, odd_dir))
    assert extract_shuffle_keys(plan) == [["client_id", "_piece"]]
    assert (plan.count("FileScan"), plan.count(" Sort ")) == (1, 1)


def test_habit_windows_and_member_join_share_a_shuffle(spark, odd_dir):
    plan = get_executed_plan(
        visit_features(
            read_table(spark, odd_dir, "checkins"),
            read_table(spark, odd_dir, "members"),
        )
    )
    assert extract_shuffle_keys(plan).count(["client_id", "_piece"]) == 2


@pytest.mark.parametrize(
    "query", [splits.stratified_visit_folds, splits.assign_batches]
)
def test_splits_avoid_expensive_joins_and_python_udfs(spark, odd_dir, query):
    plan = get_executed_plan(query(spark, odd_dir))
    assert not re.search("Cartesian|NestedLoop|SortMergeJoin|Python|InArrow", plan)
    assert any("_piece" in keys for keys in extract_shuffle_keys(plan))


def test_weekly_windows_reuse_client_partitioning(spark, odd_dir):
    plan = get_executed_plan(door_log.moving_times_per_week(spark, odd_dir))
    assert ["client_id", "_piece", "week_start"] not in extract_shuffle_keys(plan)


def test_member_join_salts_skewed_client_key(spark, odd_dir):
    assert (
        extract_shuffle_keys(
            get_executed_plan(door_log.enrich_checkins(spark, odd_dir))
        ).count(["client_id", "_piece"])
        == 2
    )
