"""Tests for column expressions against hand-computed expected values."""

import math
from datetime import UTC, date, datetime

import numpy as np
import pytest

from habitscore.frames import create_small_dataframe
from habitscore.functions import clock, encoding, missing, probabilities
from habitscore.functions.shuffling import with_permutation


@pytest.fixture
def values(spark):
    def evaluate(expression, schema, *rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in create_small_dataframe(spark, rows, schema)
            .select(expression)
            .collect()
        ]

    return evaluate


def test_gender_code_requires_exact_match(values):
    assert values(
        encoding.gender_code(), "gender string", "男性", "女性", "男性 ", "", None
    ) == [0, 1, -1, -1, -1]


@pytest.mark.parametrize(
    ("clean", "expected"),
    [
        (missing.nan_as_null, [math.inf, -math.inf, None, None, 1.5]),
        (missing.finite_or_null, [None, None, None, None, 1.5]),
        (
            lambda name: missing.fill_non_finite(name, 9999),
            [9999, 9999, 9999, 9999, 1.5],
        ),
        (missing.fill_with_zero, [0, 0, 0, 0, 1.5]),
        (
            lambda name: missing.fill_with_zero(name, keep_negative_infinity=True),
            [0, -math.inf, 0, 0, 1.5],
        ),
    ],
)
def test_missing_values(values, clean, expected):
    assert (
        values(clean("x"), "x double", math.inf, -math.inf, math.nan, None, 1.5)
        == expected
    )


def test_class_weight_defaults_to_one(values):
    weights = encoding.parse_class_weights('{"1": 5, "2": 0.5}')
    assert values(encoding.class_weight(weights), "category_id int", 0, 1, 2, 10) == [
        1,
        5,
        0.5,
        1,
    ]


@pytest.mark.parametrize(
    "text", ["", "[1, 5]", '{"a": 1}', '{"0": null}', '{"0": -1}', '{"0": NaN}']
)
def test_rejects_invalid_class_weights(text):
    with pytest.raises(ValueError, match="class weights"):
        encoding.parse_class_weights(text)


def test_probability_ties_resolve_to_lowest_class(values):
    schema = "proba_0 double, proba_1 double, proba_2 double"
    assert values(
        probabilities.most_probable_class(),
        schema,
        (0.4, 0.4, 0.2),
        (0.2, 0.4, 0.4),
        (0, 0, 1),
    ) == [0, 1, 2]


def test_daylight_saving_does_not_shift_local_timestamps(values):
    in_dst_gap = datetime(2023, 3, 12, 2, 30)
    after_dst_gap = datetime(2023, 3, 12, 3, 30, 30)
    schema = "start timestamp_ntz, end timestamp_ntz"
    assert values(clock.timestamp_ntz_literal(in_dst_gap), schema, (None, None)) == [
        in_dst_gap
    ]
    assert values(clock.hour_start("start"), schema, (in_dst_gap, None)) == [
        datetime(2023, 3, 12, 2)
    ]
    assert values(
        clock.minutes_between("start", "end"),
        schema,
        (in_dst_gap, after_dst_gap),
        (after_dst_gap, in_dst_gap),
    ) == [60.5, None]


def test_week_start_crosses_year_boundary(values):
    timestamps = datetime(2025, 1, 5, 23, 59), datetime(2025, 1, 6)
    assert values(clock.week_start("x"), "x timestamp_ntz", *timestamps) == [
        date(2024, 12, 30),
        date(2025, 1, 6),
    ]


@pytest.mark.parametrize(
    "moment", ["2024-01-24", date(2024, 1, 24), datetime(2024, 1, 24, tzinfo=UTC)]
)
def test_timestamp_ntz_literal_requires_naive_datetime(moment):
    with pytest.raises(TypeError):
        clock.timestamp_ntz_literal(moment)


def permutation(spark, size, seed):
    return [
        row.turn
        for row in with_permutation(
            spark.range(size), "id", "turn", size, seed
        ).collect()
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 97])
def test_permutation_contains_each_index_once(spark, size):
    assert sorted(permutation(spark, size, 1)) == list(range(size))


def test_permutation_is_reproducible_and_uncorrelated(spark):
    indices = permutation(spark, 2000, 1)
    assert indices == permutation(spark, 2000, 1) != permutation(spark, 2000, 2)
    assert abs(np.corrcoef(indices, range(2000))[0, 1]) < 0.1
    assert abs(np.corrcoef(indices[1:], indices[:-1])[0, 1]) < 0.1
    assert len(set(np.diff(indices) % 2000)) > 1000
