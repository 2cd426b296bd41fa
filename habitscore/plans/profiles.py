"""Queries that profile the visit table."""

from pyspark.sql import DataFrame, SparkSession

from habitscore.jobs.sequence import load_pretrained_scalers
from habitscore.operators.profiles import active_clients, class_quantiles, monthly_drift
from habitscore.sources.tables import read_table


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly step feature drift against the saved scaler to detect when the model needs retraining."""
    return monthly_drift(
        read_table(spark, data_dir, "visits"), load_pretrained_scalers(spark, data_dir)
    )


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct clients per gym, for sizing scoring and tuning runs."""
    return active_clients(read_table(spark, data_dir, "visits"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles of each step feature per class."""
    return class_quantiles(read_table(spark, data_dir, "visits"), (1, 25, 50, 75, 99))
