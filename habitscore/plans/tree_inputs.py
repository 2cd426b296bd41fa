"""Queries that build features and targets for the tree models."""

from pyspark.sql import DataFrame, SparkSession

from habitscore.functions.encoding import CLASS_WEIGHTS, parse_class_weights
from habitscore.operators.labels import with_targets
from habitscore.operators.lags import (
    ANCHORS,
    Lags,
    encode_features,
    lagged_histories,
    build_snapshots,
)
from habitscore.plans.defaults import TREE_VISITS, recent_visits
from habitscore.sources.tables import read_table

_LAGS = Lags(first=1, count=3)


def lag_features(spark: SparkSession, data_dir: str, lags: Lags = _LAGS) -> DataFrame:
    """Return each visit's position in the client's history and the lagged values of three habit features."""
    histories = lagged_histories(
        read_table(spark, data_dir, "visits"), lags
    ).with_counts(position="visit_number")
    return histories.rows().select(
        "visit_id", "client_id", "visit_number", *lags.columns
    )


def tree_feature_matrix(
    spark: SparkSession, data_dir: str, lags: Lags = _LAGS
) -> DataFrame:
    """Return each visit's keys, label and 22 numeric features, filling missing feature values with 0."""
    lagged_visits = lagged_histories(read_table(spark, data_dir, "visits"), lags).rows()
    feature_matrix = encode_features(lagged_visits, lags, keep_negative_infinity=True)
    return feature_matrix.select("visit_id", "client_id", "category_id", *lags.features)


def client_snapshots(
    spark: SparkSession, data_dir: str, lags: Lags = _LAGS
) -> DataFrame:
    """Return feature rows for the first and latest of each client's recent visits to the selected gyms."""
    snapshots = build_snapshots(
        recent_visits(spark, data_dir, TREE_VISITS), lags, ANCHORS
    )
    feature_matrix = encode_features(snapshots, lags, keep_negative_infinity=True)
    return feature_matrix.select("client_id", "anchor", "visit_id", *lags.features)


def label_targets(
    spark: SparkSession, data_dir: str, class_weights: str = CLASS_WEIGHTS
) -> DataFrame:
    """Return the label index, one-hot class indicators and class weight for each labelled visit."""
    labels = read_table(spark, data_dir, "visits").select("visit_id", "category_id")
    return with_targets(labels, parse_class_weights(class_weights))
