"""Queries that derive features from the raw door log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitscore.functions.clock import timestamp_ntz_literal
from habitscore.jobs.features import VisitFeatures
from habitscore.operators.checkins import enrich, with_gym_density
from habitscore.operators.habits import (
    checkin_histories,
    with_attendance,
    with_carried_counters,
    with_skipped_days,
    with_training_minutes,
)
from habitscore.operators.ordered import OrderedGroups
from habitscore.plans.defaults import FIRST_BUILD_TIME
from habitscore.schema import DERIVED_FEATURES
from habitscore.sources.tables import read_table
from habitscore.sources.workspace import make_scratch_path

_KEYS = ("checkin_id", "client_id")


def _load_histories(spark: SparkSession, data_dir: str) -> OrderedGroups:
    return checkin_histories(read_table(spark, data_dir, "checkins"))


def _compute_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_attendance(
        with_carried_counters(_load_histories(spark, data_dir))
    ).rows()


def enrich_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member check-ins enriched with member attributes and calendar fields from the entry time."""
    return enrich(
        read_table(spark, data_dir, "checkins"), read_table(spark, data_dir, "members")
    )


def moving_skipped_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days skipped since the previous check-in and the moving average over the last four check-ins."""
    features = with_skipped_days(_load_histories(spark, data_dir)).rows()
    return features.select(*_KEYS, "skipped_days", "mov_avg_skipped_days")


def moving_training_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visit's duration in minutes and the moving average over the last four check-ins."""
    features = with_training_minutes(_load_histories(spark, data_dir)).rows()
    return features.select(*_KEYS, "minutes", "mov_avg_training_period_minute")


def moving_times_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's week-to-date visit count and the moving average over the last four check-ins."""
    features = _compute_attendance(spark, data_dir)
    return features.select(
        *_KEYS, "week_start", "week_visits", "mov_avg_training_times_per_week"
    )


def moving_week_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's week-to-date active days and the four-check-in moving average as a fraction of a week."""
    features = _compute_attendance(spark, data_dir)
    return features.select(*_KEYS, "week_days", "mov_avg_client_week_discipline")


def running_attendance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running ratio of active days to elapsed days since each client's first check-in."""
    features = _compute_attendance(spark, data_dir)
    return features.select(*_KEYS, "active_days", "elapsed_days", "attendance_ratio")


def checkin_gym_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each check-in, count the check-ins at the same gym in the same clock hour."""
    checkins = read_table(spark, data_dir, "checkins").select(
        "checkin_id", "gym_id", "entered_at"
    )
    return with_gym_density(checkins).select(
        "checkin_id", "gym_id", "hour_start", "gym_density"
    )


def build_visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the visit table used for training and scoring, quarantining invalid check-ins."""
    features = VisitFeatures(spark, make_scratch_path(spark, "visit-features"))
    features.build(
        read_table(spark, data_dir, "checkins"), read_table(spark, data_dir, "members")
    )
    return features.visits.read()


def refresh_visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visit table from check-ins received before 2025, upsert the rest, and add ``change_kind``."""
    checkins = read_table(spark, data_dir, "checkins")
    members = read_table(spark, data_dir, "members")
    features = VisitFeatures(spark, make_scratch_path(spark, "visit-features"))
    features.build(
        checkins.filter(F.col("received_at") < timestamp_ntz_literal(FIRST_BUILD_TIME)),
        members,
    )
    changes = features.refresh(checkins, members).select("visit_id", "change_kind")
    visits = features.visits.read().select(
        "visit_id", "client_id", "visit_date", *DERIVED_FEATURES
    )
    return visits.join(changes, "visit_id", "left").fillna({"change_kind": "unchanged"})


def refresh_after_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visit table from an earlier member snapshot, sync it with current members, and add ``change_kind``."""
    checkins = read_table(spark, data_dir, "checkins")
    features = VisitFeatures(spark, make_scratch_path(spark, "visit-features"))
    features.build(checkins, read_table(spark, data_dir, "earlier_members"))
    changes = features.follow_members(checkins, read_table(spark, data_dir, "members"))
    return (
        features.visits.read()
        .join(changes, "visit_id", "left")
        .fillna({"change_kind": "unchanged"})
    )
