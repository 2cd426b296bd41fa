"""Tests that windows over split groups match a standard window, with no task holding all rows of a hot key."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from habitscore.frames import create_small_dataframe
from habitscore.operators.joins import lookup_join
from habitscore.operators.ordered import OrderedGroups
from habitscore.sources.workspace import materialize
from tests.support.compare import assert_same_rows, get_executed_plan

pytestmark = pytest.mark.usefixtures("small_pieces")

NUM_ROWS = 6000
ORDER_COLUMNS = ("moment", "id")


def make_reference_window():
    return Window.partitionBy("key").orderBy(*map(F.asc_nulls_last, ORDER_COLUMNS))


@pytest.fixture(scope="module")
def rows(spark):
    """Build small groups plus three hot keys: one null, one with a constant timestamp, one with mostly null timestamps."""
    rng = random.Random(3)
    start = datetime(2023, 3, 12, 2)

    def make_row(row_id):
        key = rng.choice((None, 20, 21, rng.randrange(60)))
        timestamp = start + timedelta(microseconds=rng.randrange(300))
        if key == 20:
            timestamp = start
        elif rng.random() < (0.7 if key == 21 else 0.1):
            timestamp = None
        return row_id, key, timestamp, rng.choice((None, rng.randrange(1000)))

    schema = "id long, key long, moment timestamp_ntz, value long"
    return materialize(
        create_small_dataframe(spark, map(make_row, range(NUM_ROWS)), schema), "rows"
    )


def make_ordered_groups(df, **kwargs):
    groups = OrderedGroups.of(df, ["key"], ORDER_COLUMNS, nulls_last=True, **kwargs)
    assert groups.cuts is not None
    return groups


@pytest.mark.parametrize(("before", "after"), [(3, 0), (0, 1), (4, 7)])
def test_window_functions_and_counts_match_reference(rows, before, after):
    def build_window_columns(window):
        return {
            "earlier": F.lag("value", before).over(window),
            "later": F.lead("value", after).over(window),
            "around": F.sum("value").over(window.rowsBetween(-before, after)),
        }

    groups = make_ordered_groups(rows, before=before, after=after)
    reference_window = make_reference_window()
    counts = {
        "position": F.count("*").over(reference_window),
        "size": F.count("*").over(Window.partitionBy("key")),
    }
    assert_same_rows(
        groups.with_columns(build_window_columns(groups.window))
        .with_counts(position="position", size="size")
        .rows(),
        rows.withColumns(build_window_columns(reference_window) | counts),
    )


def test_running_sums_and_minima(rows):
    value = F.col("value")
    reference_window = make_reference_window()
    assert_same_rows(
        make_ordered_groups(rows, before=2)
        .with_running(sums={"total": value}, minima={"least": value})
        .rows(),
        rows.withColumns(
            {
                "total": F.zeroifnull(F.sum(value).over(reference_window)),
                "least": F.min(value).over(reference_window),
            }
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_on_split_groups_matches_standard_join(spark, rows, how):
    lookup_df = create_small_dataframe(
        spark, [(key, f"group {key}") for key in range(5, 21)], "key long, name string"
    )
    assert_same_rows(
        make_ordered_groups(rows, before=1).join(lookup_df, how).rows(),
        rows.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    ("threshold", "strategy"), [("10MB", "BroadcastHashJoin"), ("10", "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_threshold(
    spark, configure, rows, threshold, strategy
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    lookup_df = spark.range(5, 22).selectExpr("id AS key", "-id AS other")
    joined_df = lookup_join(rows, lookup_df, ["key"], "id", "left")
    assert_same_rows(
        joined_df, rows.join(lookup_df, "key", "left").select(*rows.columns, "other")
    )
    plan = get_executed_plan(joined_df)
    assert strategy in plan and ("_piece" in plan) == (strategy == "SortMergeJoin")


def test_empty_partition_keys_treat_table_as_one_group(rows):
    numbered_df = (
        OrderedGroups.of(rows, [], ["id"]).with_counts(position="position").rows()
    )
    assert_same_rows(numbered_df, rows.withColumn("position", F.col("id") + 1))


def test_split_planning_handles_duplicate_rows(rows):
    duplicated_df = rows.withColumn(
        "copy",
        F.explode(F.sequence(F.lit(1), F.when(F.col("id") == 7, 3000).otherwise(2))),
    )
    groups = make_ordered_groups(rows, before=3, planned_on=duplicated_df)
    assert_same_rows(
        groups.with_columns({"earlier": F.lag("id", 3).over(groups.window)}).rows(),
        rows.withColumn("earlier", F.lag("id", 3).over(make_reference_window())),
    )


def test_partition_size_and_overlap_are_bounded(rows):
    groups = make_ordered_groups(rows, before=3)
    sizes = [
        partition["count"]
        for partition in groups.frame.groupBy(*groups.partition).count().collect()
    ]
    assert max(sizes) < NUM_ROWS / 30
    assert NUM_ROWS < sum(sizes) < 1.05 * NUM_ROWS


def test_balanced_groups_are_not_split(rows):
    assert (
        OrderedGroups.of(
            rows.withColumn("key", F.col("id") % 500), ["key"], ORDER_COLUMNS, before=3
        ).cuts
        is None
    )
