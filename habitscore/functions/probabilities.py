"""Expressions over the class probabilities ``proba_0`` to ``proba_2``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from habitscore.schema import CLASSES, PROBABILITIES


def has_valid_probabilities() -> Column:
    """Check that every probability is in [0, 1], which excludes null and NaN."""
    return F.expr(
        " AND ".join(f"{name} >= 0 AND {name} <= 1" for name in PROBABILITIES)
    )


def most_probable_class() -> Column:
    """Return the class with the highest probability, breaking ties by lowest label."""
    cases = " ".join(
        f"WHEN {name} THEN {label}"
        for label, name in zip(CLASSES, PROBABILITIES, strict=True)
    )
    return F.expr(f"CASE greatest({', '.join(PROBABILITIES)}) {cases} END")


def probability_columns(probabilities: Column) -> dict[str, Column]:
    """Split an array of class probabilities into one column per class."""
    return {name: probabilities[index] for index, name in enumerate(PROBABILITIES)}
