"""Queries that divide the training visits into train/test splits, folds and batches."""

from pyspark.sql import DataFrame, SparkSession

from habitscore.jobs.intake import write_split
from habitscore.operators.extracts import (
    VISIT_ORDER,
    client_histories,
    filter_histories_by_length,
    drop_short_histories,
)
from habitscore.operators.labels import label_pairs
from habitscore.operators.splits import (
    client_folds,
    stable_split,
    stratified_split,
    with_batches,
    with_visit_folds,
)
from habitscore.plans.defaults import BATCH_SIZE, MIN_HISTORY, training_visits
from habitscore.sources.workspace import materialize, make_scratch_path


def client_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (client, label) pairs, which identify clients whose label changes."""
    return label_pairs(training_visits(spark, data_dir))


def stratified_client_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split clients 80/20 with exact stratification and write each split's visits. Returns one row per client."""
    visits = training_visits(spark, data_dir)
    client_splits = stratified_split(visits)
    write_split(visits, client_splits, make_scratch_path(spark, "sides"))
    return client_splits


def approx_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of clients, keeping assignments stable as the data grows or labels change."""
    return stable_split(training_visits(spark, data_dir))


def stratified_visit_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign visits to five stratified folds without shuffling."""
    visit_folds = with_visit_folds(training_visits(spark, data_dir))
    return visit_folds.select(
        "visit_id", "client_id", "category_id", "class_rank", "fold"
    )


def stratified_client_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign clients to five stratified folds, so no client appears in both training and validation data."""
    return client_folds(training_visits(spark, data_dir))


def min_history_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits of clients with enough history to train the sequence model."""
    histories = filter_histories_by_length(
        client_histories(training_visits(spark, data_dir)), MIN_HISTORY
    )
    return histories.rows().select("visit_id", "client_id", "client_visits")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ordered training examples into batches of 32 and shuffle the batch order."""
    visits = drop_short_histories(training_visits(spark, data_dir), MIN_HISTORY)
    examples = materialize(visits.select("client_id", *VISIT_ORDER), "examples")
    return with_batches(examples, BATCH_SIZE).select(
        "visit_id", "client_id", "batch", "slot", "turn"
    )
