"""Normalize missing values, which sources represent as null, NaN or infinity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nan_as_null(name: str) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return F.expr(f"nanvl(`{name}`, null)")


def finite_or_null(name: str) -> Column:
    """Cast the column to double and replace NaN and infinities with null."""
    # Spark sorts NaN above infinity, so one comparison covers NaN and both infinities.
    return F.expr(f"if(abs(double(`{name}`)) < double('inf'), double(`{name}`), null)")


def fill_non_finite(name: str, fill_value: float) -> Column:
    """Cast the column to double and replace null, NaN and infinities with ``fill_value``."""
    return F.coalesce(finite_or_null(name), F.lit(float(fill_value)))


def fill_with_zero(name: str, *, keep_negative_infinity: bool = False) -> Column:
    """Cast the column to double and replace null, NaN and infinities with 0, optionally keeping negative infinity."""
    if keep_negative_infinity:
        return F.expr(f"if(double(`{name}`) < double('inf'), double(`{name}`), 0d)")
    return fill_non_finite(name, 0)


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: nan_as_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every double column."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )
