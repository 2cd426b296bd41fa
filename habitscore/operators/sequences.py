"""Input examples for the neural network: a chronological sequence of visit vectors (``steps``) and a ``static`` vector."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitscore.functions.clock import timestamp_ntz_literal
from habitscore.functions.encoding import (
    one_hot_encode_class,
    class_weight,
    gender_code,
    is_valid_class,
    with_gender_code,
)
from habitscore.functions.missing import finite_or_null, nans_to_null
from habitscore.operators.extracts import (
    VISIT_ORDER,
    latest_visits,
    latest_first_window,
    filter_to_cutoff,
)
from habitscore.operators.ordered import OrderedGroups, cumulative_frame
from habitscore.operators.scaling import (
    SERVING_STEP_PADDING,
    STATIC_PADDING,
    TRAINING_STEP_PADDING,
    Scalers,
    step_values,
)
from habitscore.schema import STATIC_FEATURES, STEP_FEATURES


def _indicators() -> Column:
    return F.array(*one_hot_encode_class().values()).alias("indicators")


def visit_examples(
    histories: OrderedGroups, scalers: Scalers, length: int
) -> DataFrame:
    """Build one example per visit from that visit and the client's next ``length - 1``, right-padding short sequences.

    The static vector and label come from the starting visit. ``histories`` must be built with ``after >= length - 1``.
    """
    window = histories.window
    padding_step = scalers.empty_step(TRAINING_STEP_PADDING)
    vectors = histories.with_columns({"gender": gender_code()}).with_columns(
        {
            "step": scalers.vector("step", TRAINING_STEP_PADDING),
            "static": scalers.vector("static", STATIC_PADDING),
        }
    )
    offsets = range(1, length)
    examples = vectors.with_columns(
        {
            "steps": F.array(
                "step",
                *(
                    F.coalesce(F.lead("step", offset).over(window), padding_step)
                    for offset in offsets
                ),
            ),
            "step_visit_ids": F.array(
                "visit_id",
                *(F.lead("visit_id", offset).over(window) for offset in offsets),
            ),
        }
    )
    return examples.rows().select(
        "visit_id",
        "client_id",
        "category_id",
        "step_visit_ids",
        "static",
        "steps",
        _indicators(),
    )


def next_visits(histories: OrderedGroups) -> DataFrame:
    """Return the ID and step features of the client's next visit for each visit, with null where unavailable."""
    source_exprs = {"next_visit_id": F.col("visit_id"), **step_values()}
    shifted_histories = histories.with_columns(
        {
            name: F.lead(expr).over(histories.window)
            for name, expr in source_exprs.items()
        }
    )
    return shifted_histories.rows().select("visit_id", "client_id", *source_exprs)


def client_examples(
    recent_visits: DataFrame,
    scalers: Scalers,
    length: int,
    *,
    skip: int = 1,
    by: Sequence[str] = ("client_id",),
) -> DataFrame:
    """Build one example per client from the output of ``latest_visits``.

    The sequence starts after the ``skip`` oldest visits; the static features and label come from the oldest visit.
    Missing values are backfilled from the client's later visits, and features that are still missing are padded.
    """
    window = latest_first_window(by)
    source_exprs = {
        name: finite_or_null(name) for name in (*STEP_FEATURES, *STATIC_FEATURES)
    } | {"category_id": F.col("category_id")}
    backfill_window = cumulative_frame(window)
    backfilled_visits = with_gender_code(recent_visits).withColumns(
        {
            **{
                name: F.last(expr, ignorenulls=True).over(backfill_window)
                for name, expr in source_exprs.items()
            },
            "last_visit": F.first("visit_date").over(backfill_window),
            "is_oldest": F.lead("visit_id").over(window).isNull(),
        }
    )
    padding_step = scalers.empty_step(SERVING_STEP_PADDING)
    steps = F.array(
        *(
            F.coalesce(F.lag("step", offset).over(window), padding_step)
            for offset in range(skip, skip + length)
        )
    )
    return (
        backfilled_visits.withColumn(
            "step", scalers.vector("step", SERVING_STEP_PADDING)
        )
        .withColumn("steps", steps)
        .filter("is_oldest")
        .select(
            *by,
            "last_visit",
            "category_id",
            scalers.vector("static", STATIC_PADDING).alias("static"),
            "steps",
        )
    )


def weighted_examples(
    examples: DataFrame, class_weights: Mapping[int, float]
) -> DataFrame:
    """Filter to client examples with a valid class label and add the one-hot indicators and class weight."""
    return examples.filter(is_valid_class()).select(
        "*", _indicators(), class_weight(class_weights).alias("class_weight")
    )


def explode_steps(examples: DataFrame, scalers: Scalers) -> DataFrame:
    """Explode examples into one row per ``step``, with one column per feature."""
    feature_exprs = (
        f"{vector_col}[{slot}] AS `{name}`"
        for scaler, vector_col in (("step", "step_values"), ("static", "static"))
        for slot, name in enumerate(scalers.features(scaler))
    )
    return examples.selectExpr(
        "*", "posexplode(steps) AS (step, step_values)"
    ).selectExpr("*", *feature_exprs)


def first_known_values(visits: DataFrame) -> DataFrame:
    """Return each client's earliest non-null, non-NaN value of every static feature and of the label."""
    sort_key = "struct(visit_date IS NULL, visit_date, visit_id)"
    agg_exprs = (
        F.expr(
            f"min_by(`{name}`, if(`{name}` IS NOT NULL, {sort_key}, null)) AS `{name}`"
        )
        for name in (*STATIC_FEATURES, "category_id")
    )
    return (
        with_gender_code(nans_to_null(visits))
        .filter("client_id IS NOT NULL")
        .groupBy("client_id")
        .agg(*agg_exprs)
    )


def latest_visits_as_of(
    visits: DataFrame, run_times: Sequence[datetime], count: int
) -> DataFrame:
    """Return each client's latest ``count`` visits as of each of ``run_times``, which must be in ascending order.

    A client's visits are emitted once per range of consecutive runs with no new visit; ``first_run`` and ``last_run``
    are the range's inclusive indices into ``run_times``. All runs share a single scan, and the first step reduces each
    client to at most ``count`` rows per run.
    """
    first_run = F.coalesce(
        *(
            F.when(F.col("visit_date") <= timestamp_ntz_literal(run_time), index)
            for index, run_time in enumerate(run_times)
        )
    )
    candidates = latest_visits(
        filter_to_cutoff(visits, run_times[-1]).withColumn("run", first_run),
        count,
        ["client_id", "run"],
    )

    window = Window.partitionBy("client_id").orderBy(*VISIT_ORDER)
    next_run = F.lead("run", default=len(run_times)).over(window)
    run_range = F.struct(
        F.col("run").alias("first_run"), (next_run - 1).alias("last_run")
    )
    return (
        candidates.withColumn("stretch", F.when(next_run > F.col("run"), run_range))
        .withColumn(
            "stretches",
            F.array(
                *(F.lead("stretch", offset).over(window) for offset in range(count))
            ),
        )
        .select(*visits.columns, F.inline("stretches"))
        .filter("first_run IS NOT NULL")
    )
