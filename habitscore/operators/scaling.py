"""Standardization of the neural network's input features.

Spark ML's ``StandardScaler`` is unsuitable here: it uses the sample standard deviation, cannot skip missing values and
always maps a feature that was constant during fitting to 0, regardless of its later values.
"""

import math
from collections.abc import Iterable, Mapping
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitscore.errors import SavedStateError
from habitscore.frames import create_small_dataframe
from habitscore.functions.encoding import with_gender_code
from habitscore.functions.missing import finite_or_null, fill_non_finite
from habitscore.schema import SCALERS_SCHEMA, STATIC_FEATURES, STEP_FEATURES

# Sentinels for missing values. Padding is scaled like any other value, so trained networks depend on these constants.
TRAINING_STEP_PADDING = 9999.0
SERVING_STEP_PADDING = 2352.0
STATIC_PADDING = 9999.0
STATIC_FIT_PADDING = 2352.0

FEATURE_GROUPS = {"step": STEP_FEATURES, "static": STATIC_FEATURES}


class Scale(NamedTuple):
    """A feature's standardization parameters and its index in the step or static vector."""

    feature: str
    scaler: str
    slot: int
    mean: float
    scale: float


class Scalers:
    """Validated scaling parameters for all step and static features."""

    def __init__(self, scales: Iterable[Scale]):
        scales = list(scales)
        for entry in scales:
            if None in entry or not (
                math.isfinite(entry.mean)
                and math.isfinite(entry.scale)
                and entry.scale > 0
            ):
                raise SavedStateError(f"unusable scaler row: {entry}")
        self.scales = sorted(
            scales, key=lambda entry: (entry.scaler != "step", entry.slot)
        )
        actual = sorted((entry.scaler, entry.feature) for entry in scales)
        expected = sorted(
            (scaler, name) for scaler, names in FEATURE_GROUPS.items() for name in names
        )
        if actual != expected:
            raise SavedStateError(
                f"the scalers need one row per feature; differing: {sorted({*actual} ^ {*expected})}"
            )
        for scaler, names in FEATURE_GROUPS.items():
            if [entry.slot for entry in self._group(scaler)] != list(range(len(names))):
                raise SavedStateError(
                    f"the {scaler} scaler's slots must run from 0 to {len(names) - 1}"
                )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        row_limit = len(STEP_FEATURES) + len(STATIC_FEATURES) + 1
        return cls(Scale(*row) for row in table.select(*Scale._fields).take(row_limit))

    @classmethod
    def identity(cls) -> Self:
        """Return scalers that leave all values unchanged."""
        return cls(
            Scale(name, scaler, slot, 0.0, 1.0)
            for scaler, names in FEATURE_GROUPS.items()
            for slot, name in enumerate(names)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(spark, self.scales, SCALERS_SCHEMA)

    def _group(self, scaler: str) -> list[Scale]:
        return [entry for entry in self.scales if entry.scaler == scaler]

    def features(self, scaler: str) -> list[str]:
        """Return the feature names of the ``step`` or ``static`` vector, in slot order."""
        return [entry.feature for entry in self._group(scaler)]

    def columns(self, scaler: str, padding: float) -> dict[str, Column]:
        """Return a vector's padded and standardized features, in slot order. Gender must already be encoded."""
        return {
            name: (fill_non_finite(name, padding) - mean) / scale
            for name, _, _, mean, scale in self._group(scaler)
        }

    def vector(self, scaler: str, padding: float) -> Column:
        return F.array(*self.columns(scaler, padding).values())

    def empty_step(self, padding: float) -> Column:
        """Return the standardized padding vector for a missing time step."""
        return F.lit(
            [(padding - entry.mean) / entry.scale for entry in self._group("step")]
        )


def feature_statistics(
    df: DataFrame, feature_exprs: Mapping[str, Column], group_cols: Iterable[str] = ()
) -> DataFrame:
    """Compute ``rows``, ``observed`` (non-null count), ``mean`` and ``deviation`` per group and feature.

    All features share one aggregation. ``deviation`` is the population standard deviation, set to exactly 0 for
    constant features to avoid floating-point error.
    """
    group_cols = list(group_cols)
    agg_exprs = (
        F.expr(
            f"""named_struct(
                'feature', '{name}', 'rows', count(*), 'observed', count(`{name}`), 'mean', avg(`{name}`),
                'deviation', if(min(`{name}`) = max(`{name}`), 0d, stddev_pop(`{name}`)))"""
        )
        for name in feature_exprs
    )
    features = df.select(
        *group_cols, *(expr.alias(name) for name, expr in feature_exprs.items())
    )
    return (
        features.groupBy(*group_cols)
        .agg(F.array(*agg_exprs).alias("features"))
        .select(*group_cols, F.inline("features"))
    )


def statistics_to_scales(statistics: DataFrame) -> DataFrame:
    """Derive ``mean`` and ``scale`` from ``feature_statistics``. Constant or all-null features get a scale of 1."""
    return statistics.selectExpr(
        "feature",
        "observed",
        "coalesce(mean, 0d) AS mean",
        "if(deviation > 0, deviation, 1d) AS scale",
    )


def step_values() -> dict[str, Column]:
    """Return the step feature columns, with non-finite values replaced by null."""
    return {name: finite_or_null(name) for name in STEP_FEATURES}


def fit_scales(visits: DataFrame) -> DataFrame:
    """Fit both scalers in one pass. Missing step values are ignored; missing static values are filled with padding."""
    feature_exprs = step_values() | {
        name: fill_non_finite(name, STATIC_FIT_PADDING) for name in STATIC_FEATURES
    }
    step_slot, static_slot = (
        F.expr(f"array_position(array{names}, feature)")
        for names in FEATURE_GROUPS.values()
    )
    return statistics_to_scales(
        feature_statistics(with_gender_code(visits), feature_exprs)
    ).select(
        "feature",
        F.when(step_slot > 0, "step").otherwise("static").alias("scaler"),
        (F.greatest(step_slot, static_slot) - 1).cast("int").alias("slot"),
        "observed",
        "mean",
        "scale",
    )


def standardize(visits: DataFrame, scalers: Scalers) -> DataFrame:
    """Replace the 13 network features of each visit with their padded and standardized values."""
    scaled_cols = scalers.columns("step", TRAINING_STEP_PADDING) | scalers.columns(
        "static", STATIC_PADDING
    )
    return with_gender_code(visits).withColumns(scaled_cols)
