"""Queries that build scalers and input examples for the sequence model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitscore.functions.encoding import CLASS_WEIGHTS, parse_class_weights
from habitscore.jobs.sequence import load_pretrained_scalers
from habitscore.operators.extracts import client_histories, drop_short_histories
from habitscore.operators.scaling import Scalers, fit_scales, standardize
from habitscore.operators.sequences import (
    client_examples,
    first_known_values,
    next_visits,
    explode_steps,
    visit_examples,
    weighted_examples,
)
from habitscore.plans.defaults import (
    MIN_HISTORY,
    SEQUENCE_LENGTH,
    SEQUENCE_VISITS,
    TUNING_CUTOFF,
    isolated_settings,
    recent_visits,
    training_visits,
)
from habitscore.schema import CLASSES, STATIC_FEATURES, STEP_FEATURES
from habitscore.sources.tables import read_table


def fit_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the step and static scalers on the training visits, save them, and return the saved table."""
    visits = drop_short_histories(training_visits(spark, data_dir), MIN_HISTORY)
    return (
        isolated_settings(spark, data_dir)
        .models(spark)
        .save_scalers(fit_scales(visits))
    )


def standardize_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved scalers to every visit, without refitting them."""
    scaled = standardize(
        read_table(spark, data_dir, "visits"), load_pretrained_scalers(spark, data_dir)
    )
    return scaled.select("visit_id", *STEP_FEATURES, *STATIC_FEATURES)


def training_sequences(
    spark: SparkSession, data_dir: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return padded, unscaled features for each visit and the client's following visits, one row per visit and step."""
    scalers = Scalers.identity()
    histories = client_histories(
        read_table(spark, data_dir, "visits"), after=length - 1
    )
    examples = visit_examples(histories, scalers, length)
    source_id = F.expr("step_visit_ids[step] AS source_visit_id")
    return explode_steps(examples, scalers).select(
        "visit_id", "step", "client_id", source_id, "category_id", *STEP_FEATURES
    )


def training_examples(
    spark: SparkSession, data_dir: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build the full training set, one row per visit and step: scaled step and static features and one-hot labels."""
    visits = drop_short_histories(training_visits(spark, data_dir), MIN_HISTORY)
    scaler_stats = (
        isolated_settings(spark, data_dir)
        .models(spark)
        .save_scalers(fit_scales(visits))
    )
    scalers = Scalers.from_table(scaler_stats)
    num_visits = scaler_stats.agg(F.max("observed")).first()[0]
    histories = client_histories(visits, after=length - 1, size=num_visits)
    one_hot_cols = (
        F.expr(f"indicators[{index}] AS is_class_{label}")
        for index, label in enumerate(CLASSES)
    )
    steps = explode_steps(visit_examples(histories, scalers, length), scalers)
    return steps.select(
        "visit_id", "step", "client_id", *STEP_FEATURES, *STATIC_FEATURES, *one_hot_cols
    )


def next_visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each visit, return the step features of the client's next visit. Serving sequences start with this shift."""
    return next_visits(client_histories(read_table(spark, data_dir, "visits"), after=1))


def first_known_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's earliest non-missing value for every static feature and the label."""
    return first_known_values(read_table(spark, data_dir, "visits"))


def serving_sequences(
    spark: SparkSession,
    data_dir: str,
    length: int = SEQUENCE_LENGTH,
    visit_count: int = SEQUENCE_VISITS,
) -> DataFrame:
    """Return unscaled scoring features per client and step for the selected gyms, backward-filling missing values."""
    scalers = Scalers.identity()
    examples = client_examples(
        recent_visits(spark, data_dir, visit_count), scalers, length
    )
    return explode_steps(examples, scalers).select("client_id", "step", *STEP_FEATURES)


def tuning_examples(
    spark: SparkSession, data_dir: str, class_weights: str = CLASS_WEIGHTS
) -> DataFrame:
    """Build the tuning set, one row per labelled client and step, applying the saved scalers and class weights."""
    scalers = load_pretrained_scalers(spark, data_dir)
    examples = client_examples(
        recent_visits(spark, data_dir, SEQUENCE_VISITS, TUNING_CUTOFF),
        scalers,
        SEQUENCE_LENGTH,
    )
    steps = explode_steps(
        weighted_examples(examples, parse_class_weights(class_weights)), scalers
    )
    return steps.select(
        "client_id",
        "step",
        "category_id",
        "class_weight",
        *STEP_FEATURES,
        *STATIC_FEATURES,
    )
