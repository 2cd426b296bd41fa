"""Tests for operators on hand-computed cases, with parameters that the built-in queries do not use."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from habitscore.errors import SavedStateError
from habitscore.frames import create_small_dataframe
from habitscore.operators import extracts, labels
from habitscore.operators.exports import parse_exports
from habitscore.operators.extracts import (
    filter_by_gyms,
    client_histories,
    latest_visits,
    filter_histories_by_length,
    drop_short_histories,
)
from habitscore.operators.habits import (
    checkin_histories,
    with_carried_counters,
    with_habits,
)
from habitscore.operators.lags import (
    ANCHORS,
    Lags,
    encode_features,
    lagged_histories,
    build_snapshots,
)
from habitscore.operators.metrics import confusion_counts, summarize_metrics
from habitscore.operators.scaling import Scalers, fit_scales, standardize
from habitscore.operators.sequences import (
    client_examples,
    visit_examples,
    weighted_examples,
)
from habitscore.schema import VISIT_EXPORTS_SCHEMA
from habitscore.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import make_export_line, frame

VARIED_FEATURE = "mov_avg_skipped_days"
VARIED_FEATURE_INDEX = 1


def make_visits(spark, values_by_client):
    """Build daily visits that vary in one feature, with each client's values taken from ``values_by_client``."""
    rows = [
        {
            "visit_id": 10 * client_id + day,
            "client_id": client_id,
            "visit_date": datetime(2024, 1, day),
            VARIED_FEATURE: x,
        }
        for client_id, values in values_by_client.items()
        for day, x in enumerate(values, 1)
    ]
    return frame(spark, "visits", reversed(rows)).withColumn("category_id", F.lit(2))


def collect_column(df, name, sort_key="visit_id"):
    return [row[name] for row in df.orderBy(sort_key).collect()]


def collect_sequences(examples, sort_key):
    return [
        [step[VARIED_FEATURE_INDEX] for step in steps]
        for steps in collect_column(examples, "steps", sort_key)
    ]


@pytest.fixture
def visits(spark):
    return make_visits(spark, {1: [10, 11, 12], 2: [20, 21]})


def test_zero_lag_is_current_value_and_negative_lag_is_lead(visits):
    lagged_df = lagged_histories(visits, Lags(first=-1, count=4)).rows()
    assert collect_column(lagged_df, "skipped_days_lag-1") == [11, 12, None, 21, None]
    assert collect_column(lagged_df, "skipped_days_lag0") == [10, 11, 12, 20, 21]
    assert collect_column(
        encode_features(lagged_df, Lags(-1, 4)), "skipped_days_lag2"
    ) == [0, 0, 10, 0, 0]


def test_only_latest_snapshot_has_lags(visits):
    lags = Lags(1, 2)
    snapshots_df = encode_features(
        build_snapshots(latest_visits(visits, 8), lags, ANCHORS), lags
    ).filter("client_id = 1")
    actual = snapshots_df.select(
        "anchor", VARIED_FEATURE, "skipped_days_lag1", "skipped_days_lag2"
    ).collect()
    assert sorted(map(tuple, actual)) == [("first", 10, 0, 0), ("latest", 12, 11, 10)]


def test_training_sequences_are_padded_at_end_of_history(visits):
    examples = visit_examples(client_histories(visits, after=2), Scalers.identity(), 3)
    assert collect_sequences(examples, "visit_id") == [
        [10, 11, 12],
        [11, 12, 9999],
        [12, 9999, 9999],
        [20, 21, 9999],
        [21, 9999, 9999],
    ]
    record = examples.first()
    assert (
        len(record.static),
        [len(step) for step in record.steps],
        record.indicators,
    ) == (6, [7, 7, 7], [0, 0, 1])


def test_serving_sequences_backfill_nulls_within_each_client(spark):
    recent_df = latest_visits(
        make_visits(spark, {1: [10, None, 12, 13], 2: [20, 21], 3: [30]}), 5
    )
    skip_one_df, no_skip_df = (
        client_examples(recent_df, Scalers.identity(), 3, skip=skip) for skip in (1, 0)
    )
    assert collect_sequences(skip_one_df, "client_id") == [
        [12, 12, 13],
        [21, 2352, 2352],
        [2352, 2352, 2352],
    ]
    assert collect_sequences(no_skip_df, "client_id") == [
        [10, 12, 12],
        [20, 21, 2352],
        [30, 2352, 2352],
    ]
    record = weighted_examples(no_skip_df, {2: 20.0}).first()
    assert (record.indicators, record.class_weight) == ([0, 0, 1], 20)


def test_short_histories_are_dropped_entirely(visits):
    assert collect_column(
        filter_histories_by_length(client_histories(visits), 3).rows(), "client_id"
    ) == [1, 1, 1]


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_drop_short_histories_matches_window_based_filter(
    spark, odd_dir, small_pieces, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    visits = read_table(spark, odd_dir, "visits")
    expected = (
        filter_histories_by_length(client_histories(visits), 10)
        .rows()
        .drop("client_visits")
    )
    assert_same_rows(drop_short_histories(visits, 10), expected)


def test_scalers_use_population_stddev(visits):
    scalers = Scalers.from_table(fit_scales(visits))
    assert scalers.scales[VARIED_FEATURE_INDEX][-2:] == pytest.approx((14.8, 4.707441))
    assert collect_column(standardize(visits, scalers), VARIED_FEATURE)[
        0
    ] == pytest.approx(-1.019662)


def test_constant_feature_is_centered_but_not_scaled(spark):
    scalers = Scalers.from_table(fit_scales(make_visits(spark, {1: [0.1] * 7})))
    assert collect_column(
        standardize(make_visits(spark, {1: [4.1]}), scalers), VARIED_FEATURE
    ) == [pytest.approx(4)]


@pytest.mark.parametrize(
    "change",
    [
        {"scale": 0.0},
        {"scale": math.inf},
        {"mean": math.nan},
        {"mean": None},
        {"slot": 3},
        {"scaler": "static"},
    ],
)
def test_rejects_invalid_scalers(change):
    first, *others = Scalers.identity().scales
    with pytest.raises(SavedStateError):
        Scalers([first._replace(**change), *others])


def test_missing_scaler_row_error_includes_feature_name():
    with pytest.raises(SavedStateError, match="hour"):
        Scalers(Scalers.identity().scales[1:])


def compute_metrics(spark, labels, predictions):
    return summarize_metrics(
        confusion_counts(
            create_small_dataframe(
                spark, zip(labels, predictions), "label int, prediction int"
            )
        )
    )


def test_metrics(spark):
    metrics = compute_metrics(
        spark, labels=[0, 0, 0, 1, 1, 2], predictions=[0, 0, 1, 1, 1, 0]
    )
    assert [cell["rows"] for cell in metrics["confusion"]] == [
        2,
        1,
        0,
        0,
        2,
        0,
        1,
        0,
        0,
    ]
    assert (metrics["accuracy"], metrics["macro_f1"]) == pytest.approx((2 / 3, 22 / 45))
    assert [row["f1_score"] for row in metrics["report"]] == pytest.approx(
        [2 / 3, 0.8, 0, 2 / 3, 22 / 45, 0.6]
    )


def test_macro_f1_excludes_absent_classes(spark):
    metrics = compute_metrics(spark, labels=[0, 0], predictions=[0, 2])
    assert [row["row_name"] for row in metrics["report"]][:2] == ["class 0", "class 2"]
    assert metrics["macro_f1"] == pytest.approx(1 / 3)


def test_habit_features_with_window_size_two(spark):
    entry_times = [
        datetime(2024, 12, 28, 9),
        datetime(2024, 12, 31, 9),
        datetime(2024, 12, 31, 9),
        datetime(2025, 1, 1, 9),
    ]
    rows = [
        {"checkin_id": checkin_id, "client_id": 1, "entered_at": entered_at}
        for checkin_id, entered_at in enumerate(entry_times)
    ]
    checkins = frame(spark, "checkins", rows)
    histories = with_carried_counters(checkin_histories(checkins, span=2))
    habits = (
        with_habits(histories, span=2)
        .rows()
        .orderBy("checkin_id")
        .toArrow()
        .to_pydict()
    )
    assert habits["mov_avg_skipped_days"] == [None, 2, 1, 0]
    assert habits["mov_avg_training_times_per_week"] == [1, 1, 1.5, 2.5]
    assert habits["mov_avg_client_week_discipline"] == pytest.approx(
        [1 / 7, 1 / 7, 1 / 7, 1.5 / 7]
    )
    assert habits["attendance_ratio"] == [1, 2 / 4, 2 / 4, 3 / 5]


def test_export_status_reports_first_validation_error(spark):
    header, line = make_export_line(client_id="", hour="two")
    lines = [
        (header + ",hour", line),
        (header, line + ","),
        (header, line),
        make_export_line(client_id=""),
        make_export_line(),
    ]
    exports = create_small_dataframe(
        spark,
        [(line_id, *fields) for line_id, fields in enumerate(lines)],
        VISIT_EXPORTS_SCHEMA,
    )
    statuses = collect_column(parse_exports(exports), "status", "line_id")
    assert statuses == ["bad_header", "bad_width", "bad_value", "no_client", "ok"]


def test_gym_filter_join_fallback_matches_in_list(spark, odd_dir, monkeypatch):
    tables = read_table(spark, odd_dir, "visits"), read_table(spark, odd_dir, "gyms")
    expected = filter_by_gyms(*tables, ["central", "coast"])
    monkeypatch.setattr(extracts, "MAX_LISTED_GYMS", 2)
    assert_same_rows(filter_by_gyms(*tables, ["central", "coast"]), expected)


def test_high_cardinality_labels_are_encoded_by_rank(spark):
    num_labels = labels.MAX_LISTED_LABELS + 10
    visits = spark.range(2 * num_labels).selectExpr(
        "id AS visit_id", f"int(id % {num_labels} * 3 - 30) AS category_id"
    )
    assert_same_rows(
        labels.with_label_codes(visits),
        visits.selectExpr("*", "int(category_id / 3 + 10) AS label_code"),
    )
