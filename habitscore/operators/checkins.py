"""Transform the raw check-in log into the ``visits`` schema.

The log contains duplicates. It is deduplicated before any other shuffle, using an aggregation that also runs map-side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitscore.functions.clock import calendar_parts, hour_start
from habitscore.operators.habits import (
    MOVING_AVG_SPAN,
    checkin_histories,
    with_carried_counters,
    with_habits,
)
from habitscore.operators.joins import lookup_join
from habitscore.operators.ordered import OrderedGroups
from habitscore.schema import VISITS_SCHEMA, conform_to_schema

CHECKIN_COLUMNS = ("checkin_id", "client_id", "gym_id", "entered_at", "left_at")
GYM_HOUR_KEYS = ("gym_id", "hour_start")


def checkin_status() -> Column:
    """Return a check-in's validation status: ``ok`` or the first failure reason."""
    return (
        F.when(F.isnull("client_id"), "no_client")
        .when(F.isnull("entered_at"), "no_time")
        .otherwise("ok")
    )


def with_hour_start(checkins: DataFrame) -> DataFrame:
    return checkins.withColumn("hour_start", hour_start("entered_at"))


def enrich(raw_checkins: DataFrame, members: DataFrame) -> DataFrame:
    """Return deduplicated member check-ins with member attributes and calendar fields for the entry time."""
    checkins = raw_checkins.select("checkin_id", "client_id", "gym_id", "entered_at")
    attributes = members.select(
        "client_id", "age_at_enrollment", "gender", "home_gym_id", "category_id"
    )
    joined_df = lookup_join(
        checkins.distinct(),
        attributes,
        ["client_id"],
        "checkin_id",
        planned_on=checkins,
    )
    return joined_df.withColumns(calendar_parts("entered_at"))


def with_gym_density(raw_checkins: DataFrame, size: int | None = None) -> DataFrame:
    """Deduplicate check-ins and add ``gym_density``, the check-in count for the same gym and clock hour."""
    checkins = with_hour_start(raw_checkins.distinct())
    groups = OrderedGroups.of(
        checkins,
        GYM_HOUR_KEYS,
        ["checkin_id"],
        planned_on=with_hour_start(raw_checkins),
        size=size,
    )
    density = F.expr("if(gym_id IS NULL OR hour_start IS NULL, null, gym_density)")
    return (
        groups.with_counts(size="gym_density").rows().withColumn("gym_density", density)
    )


def stays_to_visits(
    checkins: DataFrame,
    raw_checkins: DataFrame,
    members: DataFrame,
    span: int = MOVING_AVG_SPAN,
    size: int | None = None,
) -> DataFrame:
    """Build member visit rows from ``checkins``, the deduplicated ``raw_checkins`` with a ``gym_density`` column."""
    histories = with_carried_counters(
        checkin_histories(raw_checkins, span, checkins, size)
    )
    attributes = members.select(
        "client_id", "age_at_enrollment", "gender", "category_id"
    )
    features_df = (
        with_habits(histories, span)
        .join(attributes)
        .rows()
        .withColumns(calendar_parts("entered_at"))
    )
    return conform_to_schema(
        features_df.withColumnsRenamed(
            {"checkin_id": "visit_id", "entered_at": "visit_date"}
        ),
        VISITS_SCHEMA,
        "features",
    )


def visit_features(
    raw_checkins: DataFrame,
    members: DataFrame,
    span: int = MOVING_AVG_SPAN,
    size: int | None = None,
) -> DataFrame:
    """Build one visit row per distinct member check-in with an entry time. Gym density also counts non-members.

    Pass the row count of ``raw_checkins`` as ``size`` to avoid a count for each window.
    """
    dated_df = raw_checkins.select(*CHECKIN_COLUMNS).filter("entered_at IS NOT NULL")
    return stays_to_visits(
        with_gym_density(dated_df, size), raw_checkins, members, span, size
    )


def invalid_checkins(raw_checkins: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct check-ins that produce no visit row, with the rejection ``reason``."""
    is_complete = checkin_status() == "ok"
    checkins = raw_checkins.select(
        *CHECKIN_COLUMNS, F.when(is_complete, F.col("client_id")).alias("member_id")
    )
    member_ids = members.select(F.col("client_id").alias("member_id"))
    invalid_df = lookup_join(
        checkins.distinct(),
        member_ids,
        ["member_id"],
        "checkin_id",
        "left_anti",
        checkins,
    )
    reason = F.when(is_complete, "unknown_member").otherwise(checkin_status())
    return invalid_df.select(*CHECKIN_COLUMNS, reason.alias("reason"))
