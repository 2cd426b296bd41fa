"""Numeric encoding of genders and class labels."""

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitscore.schema import CLASSES

# Codes for the two gender values recorded by the front desk (male, female).
GENDER_CODES = {"男性": 0, "女性": 1}
OTHER_GENDER = -1

# Per-class sample weights used to upweight the minority classes.
CLASS_WEIGHTS = '{"0": 1, "1": 5, "2": 20}'


def gender_code(col_name: str = "gender") -> Column:
    """Encode gender by exact match. Whitespace-padded, unknown and null values map to ``OTHER_GENDER``."""
    cases = " ".join(
        f"WHEN '{gender}' THEN {code}" for gender, code in GENDER_CODES.items()
    )
    return F.expr(f"CASE `{col_name}` {cases} ELSE {OTHER_GENDER} END")


def with_gender_code(df: DataFrame) -> DataFrame:
    """Replace the ``gender`` string with its numeric code."""
    return df.withColumn("gender", gender_code())


def is_valid_class(col_name: str = "category_id") -> Column:
    """Check whether the label is one of the supported classes."""
    return F.col(col_name).isin(*CLASSES)


def one_hot_encode_class(col_name: str = "category_id") -> dict[str, Column]:
    """Return a 0/1 indicator column for each class, including classes absent from the data."""
    return {
        f"is_class_{label}": F.expr(f"int(`{col_name}` <=> {label})")
        for label in CLASSES
    }


def parse_class_weights(text: str) -> dict[int, float]:
    """Parse a JSON object that maps labels to non-negative weights."""
    try:
        weights = {
            int(label): float(weight) for label, weight in json.loads(text).items()
        }
    except (AttributeError, TypeError, ValueError) as error:
        raise ValueError(
            f"class weights must be a JSON object of labels and numbers, not {text!r}"
        ) from error
    if not all(math.isfinite(weight) and weight >= 0 for weight in weights.values()):
        raise ValueError(f"class weights must be finite and not negative: {text!r}")
    return weights


def class_weight(weights: Mapping[int, float], col_name: str = "category_id") -> Column:
    """Return the label's weight, defaulting to 1 for unlisted labels."""
    cases = (
        F.when(F.col(col_name) == label, float(weight))
        for label, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(1.0))
