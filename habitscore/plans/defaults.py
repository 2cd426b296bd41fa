"""Default parameters for the predefined queries."""

from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from habitscore.jobs.settings import Settings
from habitscore.operators.extracts import (
    filter_by_gyms,
    labelled_visits,
    latest_visits,
    filter_to_cutoff,
)
from habitscore.sources.history import ScoreHistory
from habitscore.sources.tables import read_table
from habitscore.sources.workspace import make_scratch_path

TRAINING_CUTOFF = datetime(2024, 1, 24)
TUNING_CUTOFF = datetime(2024, 1, 28)
RUN_TIME = datetime(2024, 2, 1)
DOOR_LOG_RUN_TIME = datetime(2025, 2, 1)
FIRST_BUILD_TIME = datetime(2025, 1, 1)
BACKTEST_CUTOFFS = (datetime(2023, 7, 1), datetime(2023, 10, 1), datetime(2024, 1, 1))
BACKFILL_TIMES = (
    *(datetime(2023, month, 1) for month in range(2, 13)),
    datetime(2024, 1, 1),
    datetime(2024, 2, 1),
)
HORIZON = timedelta(days=30)

GYM_LABELS = ("central", "coast")
TREE_VISITS = 8
SEQUENCE_VISITS = 5
SEQUENCE_LENGTH = 4
MIN_HISTORY = 10
BATCH_SIZE = 32
NUM_MICRO_BATCHES = 3

# The default grids have 265 candidates of hundreds of trees each. These keep two candidates per model family.
QUICK_GRIDS = {
    "sampled_boosting": {
        "stepSize": (0.3,),
        "maxIter": (3, 6),
        "featureSubsetStrategy": ("0.85",),
        "subsamplingRate": (0.8,),
        "maxDepth": (3,),
    },
    "random_forest": {
        "numTrees": (20,),
        "featureSubsetStrategy": ("sqrt",),
        "maxDepth": (4, 6),
        "impurity": ("gini",),
    },
    "weighted_boosting": {"stepSize": (0.3,), "maxDepth": (3,), "maxIter": (3, 6)},
}
SINGLE_FOREST = {
    "numTrees": (20,),
    "featureSubsetStrategy": ("sqrt",),
    "maxDepth": (6,),
}


def training_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled visits up to the training cutoff."""
    return labelled_visits(read_table(spark, data_dir, "visits"), TRAINING_CUTOFF)


def recent_visits(
    spark: SparkSession, data_dir: str, count: int, cutoff: datetime | None = None
) -> DataFrame:
    """Return each client's latest ``count`` visits to the selected gyms."""
    visits = filter_to_cutoff(read_table(spark, data_dir, "visits"), cutoff)
    return latest_visits(
        filter_by_gyms(visits, read_table(spark, data_dir, "gyms"), GYM_LABELS), count
    )


def isolated_settings(spark: SparkSession, data_dir: str, **values: Any) -> Settings:
    """Create settings that store models, progress, score history and streams in a new scratch directory."""
    run_dir = make_scratch_path(spark, "run")
    return Settings(
        data=data_dir,
        model_dir=f"{run_dir}/models",
        progress_dir=f"{run_dir}/progress",
        scores=f"{run_dir}/client_scores",
        stream_dir=f"{run_dir}/streams",
        **{"gym_labels": GYM_LABELS, "run_time": RUN_TIME, **values},
    )


def forest_settings(
    spark: SparkSession, data_dir: str, grid: dict = SINGLE_FOREST, **values: Any
) -> Settings:
    """Create isolated settings for training random forests on data up to the training cutoff."""
    values = {
        "cutoff": TRAINING_CUTOFF,
        "families": ["random_forest"],
        "grids": {"random_forest": grid},
        **values,
    }
    return isolated_settings(spark, data_dir, **values)


def copy_score_history(spark: SparkSession, settings: Settings) -> None:
    """Initialize the run's score history from the source table, which the queries treat as read-only."""
    ScoreHistory(spark, settings.scores).append(settings.table(spark, "client_scores"))
