"""Incremental updates to the stored visit features from new check-ins and member records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscore.concurrency import run_concurrently
from habitscore.functions.missing import nan_as_null
from habitscore.operators.checkins import (
    CHECKIN_COLUMNS,
    GYM_HOUR_KEYS,
    stays_to_visits,
    with_gym_density,
    with_hour_start,
)
from habitscore.operators.habits import MOVING_AVG_SPAN
from habitscore.operators.joins import fits_broadcast, lookup_join
from habitscore.schema import DERIVED_FEATURES, VISITS_SCHEMA
from habitscore.sources.keyed import KeyedTable
from habitscore.sources.workspace import materialize

# Feature values within this absolute tolerance are treated as unchanged.
TOLERANCE = 1e-9

_ATTRIBUTES = ("age_at_enrollment", "gender", "category_id")


def _filter_by_arrived_keys(
    checkins: DataFrame, new_checkins: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of ``checkins`` that match a new check-in on ``join_keys``, in a single scan.

    The keys are materialized first so that their size is known. A small key set filters ``checkins`` during the scan.
    """
    affected_keys = materialize(
        new_checkins.select(*join_keys).dropna().distinct(), "touched-keys"
    )
    return materialize(
        lookup_join(
            checkins.distinct(),
            affected_keys,
            join_keys,
            "checkin_id",
            "left_semi",
            checkins,
        ),
        "touched-checkins",
    )


def _pack_as_struct(visits: DataFrame, name: str) -> DataFrame:
    return visits.select("visit_id", F.struct(*VISITS_SCHEMA.names).alias(name))


def _feature_changed_expr(feature: str) -> str:
    new, old = f"new.{feature}", f"old.{feature}"
    return f"coalesce(abs({new} - {old}) > {TOLERANCE}, NOT {new} <=> {old})"


def feature_changes(
    feature_table: KeyedTable,
    checkins: DataFrame,
    new_checkins: DataFrame,
    members: DataFrame,
    span: int = MOVING_AVG_SPAN,
) -> DataFrame:
    """Return the visits to upsert into ``feature_table``, with a ``change_kind`` of ``inserted`` or ``updated``.

    ``new_checkins`` is the subset of ``checkins`` that has not been merged yet. Habit features are recomputed only
    for the affected clients, and densities only for the affected gym hours. If few visits are affected, only their
    buckets of ``feature_table`` are read.
    """
    gym_entries = with_hour_start(checkins.select("checkin_id", "gym_id", "entered_at"))
    scans = [
        lambda: _filter_by_arrived_keys(
            checkins.select(*CHECKIN_COLUMNS), new_checkins, ["client_id"]
        ),
        lambda: _filter_by_arrived_keys(
            gym_entries, with_hour_start(new_checkins), GYM_HOUR_KEYS
        ),
    ]
    client_checkins, gym_hour_checkins = run_concurrently(checkins.sparkSession, scans)
    recomputed_visits = stays_to_visits(
        client_checkins.withColumn("gym_density", F.lit(None)),
        client_checkins,
        members,
        span,
    )
    densities = with_gym_density(gym_hour_checkins).selectExpr(
        "checkin_id AS visit_id", "double(gym_density) AS new_density"
    )

    affected_ids = (
        client_checkins.select("checkin_id")
        .union(gym_hour_checkins.select("checkin_id"))
        .toDF("visit_id")
    )
    existing_visits = (
        feature_table.look_up(affected_ids.distinct())
        if fits_broadcast(affected_ids)
        else feature_table.read()
    )
    density = F.coalesce("new_density", "old.gym_density")
    return (
        _pack_as_struct(recomputed_visits, "new")
        .join(densities, "visit_id", "full")
        .join(_pack_as_struct(existing_visits, "old"), "visit_id", "left")
        .filter("new IS NOT NULL OR old IS NOT NULL")
        .withColumn("new", F.coalesce("new", "old").withField("gym_density", density))
        .filter(
            " OR ".join(["old IS NULL", *map(_feature_changed_expr, DERIVED_FEATURES)])
        )
        .selectExpr("new.*", "if(old IS NULL, 'inserted', 'updated') AS change_kind")
    )


def with_current_attributes(visits: DataFrame, members: DataFrame) -> DataFrame:
    """Return the visits of ``members`` with current member attributes, flagging changed rows as ``corrected``."""
    attributes = F.struct(nan_as_null(_ATTRIBUTES[0]).alias("age"), *_ATTRIBUTES[1:])
    existing_visits = visits.withColumn("before", attributes).drop(*_ATTRIBUTES)
    updated_visits = lookup_join(
        existing_visits,
        members.select("client_id", *_ATTRIBUTES),
        ["client_id"],
        "visit_id",
    )
    return updated_visits.select(
        *VISITS_SCHEMA.names,
        (~attributes.eqNullSafe(F.col("before"))).alias("corrected"),
    )
