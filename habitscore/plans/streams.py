"""Queries that replay a stored table out of order through a streaming job and return the job's stored output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from habitscore.jobs.modes import run
from habitscore.jobs.settings import Settings
from habitscore.jobs.streams import create_stream_job
from habitscore.plans.defaults import (
    NUM_MICRO_BATCHES,
    SEQUENCE_VISITS,
    TREE_VISITS,
    forest_settings,
    isolated_settings,
)
from habitscore.schema import PROBABILITIES
from habitscore.streaming.job import replay


def _replay_stream(spark: SparkSession, mode: str, settings: Settings) -> DataFrame:
    return replay(
        create_stream_job(spark, settings, mode), settings.data, NUM_MICRO_BATCHES
    )


def stream_checkin_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate check-ins, quarantining those missing a client ID or timestamp."""
    checkins = _replay_stream(spark, "ingest", isolated_settings(spark, data_dir))
    return checkins.select(
        "checkin_id", "status", "client_id", "gym_id", "entered_at", "left_at"
    )


def stream_gym_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly entry counts per gym."""
    return _replay_stream(spark, "density", isolated_settings(spark, data_dir))


def stream_client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each client's current habit features, accounting for late-arriving check-ins."""
    return _replay_stream(spark, "habits", isolated_settings(spark, data_dir))


def stream_recent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each client's latest eight visits for scoring."""
    recent_visits = _replay_stream(
        spark, "recent", isolated_settings(spark, data_dir, visit_count=TREE_VISITS)
    )
    return recent_visits.select("client_id", "row_number", "visit_id", "visit_date")


def stream_sequence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore clients with the saved network as their visits arrive."""
    settings = isolated_settings(
        spark, data_dir, pretrained=data_dir, visit_count=SEQUENCE_VISITS
    )
    return _replay_stream(spark, "sequence_scores", settings).select(
        "client_id", "visits", "last_visit", *PROBABILITIES
    )


def stream_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then use it to rescore clients as their visits arrive."""
    settings = forest_settings(spark, data_dir, cross_validate=False)
    run(spark, "tree", "train", settings)
    scores = _replay_stream(
        spark, "tree_scores", replace(settings, visit_count=TREE_VISITS)
    )
    return scores.select("client_id", "visit_id", *PROBABILITIES)


def stream_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the step scaler's statistics incrementally, without rereading earlier visits."""
    return _replay_stream(spark, "statistics", isolated_settings(spark, data_dir))


def stream_run_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a confusion matrix per scoring run as scores are appended."""
    return _replay_stream(spark, "confusion", isolated_settings(spark, data_dir))
