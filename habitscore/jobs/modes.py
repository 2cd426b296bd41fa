"""Single entry point for tree model, sequence model, feature table and streaming jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from habitscore.jobs import gym_networks, selection, sequence, streams, trees, tuning
from habitscore.jobs.settings import Settings
from habitscore.schema import KEYLESS_VISITS_SCHEMA
from habitscore.streaming.job import StreamJob


def _build_features(spark: SparkSession, settings: Settings) -> DataFrame:
    table = settings.feature_table(spark)
    table.build(settings.table(spark, "checkins"), settings.table(spark, "members"))
    return table.visits.read()


def _refresh_features(spark: SparkSession, settings: Settings) -> DataFrame:
    return settings.feature_table(spark).refresh(
        settings.table(spark, "checkins"), settings.table(spark, "members")
    )


def _sync_members(spark: SparkSession, settings: Settings) -> DataFrame:
    checkins = settings.table(spark, "checkins")
    members = settings.table(spark, "members")
    return settings.feature_table(spark).follow_members(checkins, members)


def _import_visits(spark: SparkSession, settings: Settings) -> DataFrame:
    table = settings.feature_table(spark)
    table.import_visits(settings.table(spark, "visits", KEYLESS_VISITS_SCHEMA))
    return table.visits.read()


MODES = {
    "features": {
        "build": _build_features,
        "refresh": _refresh_features,
        "members": _sync_members,
        "import": _import_visits,
    },
    "tree": {"train": trees.train, "inference": trees.score},
    "sequence": {
        "search": selection.search_layouts,
        "train": sequence.train,
        "tune": tuning.tune,
        "inference": sequence.score,
        "inference_counted": sequence.score_and_count,
        "tune_per_label": gym_networks.tune,
        "inference_per_label": gym_networks.score,
    },
    "stream": {
        mode: partial(streams.run_stream, mode=mode) for mode in streams.STREAMS
    },
}


def validate_mode(kind: str, mode: str) -> None:
    if mode not in MODES.get(kind, {}):
        valid_modes = ", ".join(
            f"{name} {option}" for name, options in MODES.items() for option in options
        )
        raise ValueError(f"unknown mode '{kind} {mode}'; choose from {valid_modes}")


def run(
    spark: SparkSession, kind: str, mode: str, settings: Settings
) -> DataFrame | trees.TreeTrainingResult | StreamJob:
    """Run one mode. Modes share only the model directory and score history, so each can run as a separate job."""
    validate_mode(kind, mode)
    return MODES[kind][mode](spark, settings)
