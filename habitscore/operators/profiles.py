"""Data profiling of the visit table, for capacity planning and drift detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitscore.functions.clock import month_start
from habitscore.functions.encoding import is_valid_class
from habitscore.operators.extracts import filter_to_cutoff
from habitscore.operators.ordered import cumulative_frame
from habitscore.operators.scaling import Scalers, feature_statistics, step_values
from habitscore.schema import STEP_FEATURES

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def monthly_drift(visits: DataFrame, scalers: Scalers) -> DataFrame:
    """Compute each step feature's monthly mean shift and standard deviation, both in units of the fitted scale."""
    dated_visits = visits.filter("visit_date IS NOT NULL").withColumn(
        "month_start", month_start("visit_date")
    )
    scaler_params = F.coalesce(
        *(
            F.when(F.col("feature") == entry.feature, F.lit([entry.mean, entry.scale]))
            for entry in scalers.scales
            if entry.scaler == "step"
        )
    )
    return feature_statistics(dated_visits, step_values(), ["month_start"]).select(
        "month_start",
        "feature",
        "observed",
        F.expr("rows - observed AS missing"),
        ((F.col("mean") - scaler_params[0]) / scaler_params[1]).alias("mean_shift"),
        (F.col("deviation") / scaler_params[1]).alias("spread_ratio"),
    )


def active_clients(visits: DataFrame) -> DataFrame:
    """Compute the visit count and approximate monthly and cumulative distinct client counts per gym and month.

    Each month is aggregated into one HyperLogLog sketch, so the cumulative count merges sketches, not client IDs.
    """
    monthly_sketches = (
        filter_to_cutoff(visits, None)
        .filter("gym_id IS NOT NULL")
        .groupBy("gym_id", month_start("visit_date").alias("month_start"))
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg("client_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        cumulative_frame(Window.partitionBy("gym_id").orderBy("month_start"))
    )
    return monthly_sketches.withColumns(
        {
            "clients": F.hll_sketch_estimate("sketch"),
            "clients_so_far": F.hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("sketch")


def class_quantiles(visits: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles per class and step feature, ignoring missing values."""
    percentiles_sql = ", ".join(f"{percentile:d}" for percentile in percentiles)
    fractions_sql = ", ".join(f"{percentile:d} / 100" for percentile in percentiles)
    agg_exprs = (
        F.expr(
            f"""named_struct('feature', '{name}', 'observed', count(`{name}`),
                'estimates', percentile_approx(`{name}`, array({fractions_sql}), {_QUANTILE_ACCURACY}))"""
        )
        for name in STEP_FEATURES
    )
    return (
        visits.filter(is_valid_class())
        .withColumns(step_values())
        .groupBy("category_id")
        .agg(F.array(*agg_exprs).alias("features"))
        .select("category_id", F.inline("features"))
        .selectExpr("*", "posexplode(estimates) AS (position, estimate)")
        .selectExpr(
            "category_id",
            "feature",
            f"array({percentiles_sql})[position] AS percentile",
            "observed",
            "estimate",
        )
    )
