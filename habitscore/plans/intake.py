"""Queries that ingest, validate and extract visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitscore.functions.missing import nans_to_null
from habitscore.jobs.intake import load_exports, quarantine_visits
from habitscore.operators.exports import EXPORTED_COLUMNS
from habitscore.operators.validation import count_rule_failures
from habitscore.plans.defaults import (
    SEQUENCE_VISITS,
    TREE_VISITS,
    TUNING_CUTOFF,
    recent_visits,
    training_visits,
)
from habitscore.sources.tables import read_table
from habitscore.sources.workspace import make_scratch_path


def load_visit_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported lines against the visit schema and quarantine invalid ones. Return one row per input line."""
    visits, quarantine = load_exports(
        read_table(spark, data_dir, "visit_exports"),
        make_scratch_path(spark, "exports"),
    )
    valid_visits = visits.select(
        "line_id", F.lit("ok").alias("status"), *EXPORTED_COLUMNS
    )
    return valid_visits.unionByName(
        quarantine.select("line_id", "status"), allowMissingColumns=True
    )


def validate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid visits and return the failure count for each validation rule."""
    visits = read_table(spark, data_dir, "visits")
    quarantine_visits(visits, make_scratch_path(spark, "validated"))
    return count_rule_failures(visits, read_table(spark, data_dir, "gyms"))


def training_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training input: labelled visits up to the cutoff, with NaN replaced by null."""
    return nans_to_null(training_visits(spark, data_dir))


def _numbered_extract(visits: DataFrame) -> DataFrame:
    return nans_to_null(visits).select("visit_id", "row_number", *EXPORTED_COLUMNS)


def scoring_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring input: each client's latest eight visits to the selected gyms, numbered newest first."""
    return _numbered_extract(recent_visits(spark, data_dir, TREE_VISITS))


def tuning_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuning input: each client's latest five visits to the selected gyms as of the cutoff."""
    return _numbered_extract(
        recent_visits(spark, data_dir, SEQUENCE_VISITS, TUNING_CUTOFF)
    )
