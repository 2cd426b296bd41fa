"""Strict parsing of CSV fields.

Spark's casts are lenient: they trim whitespace and accept ``55.5d``, ``inf`` or partial dates. Each field must
therefore also match the regex for its type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INTEGER = r"-?[0-9]+"
_PATTERNS = {
    IntegerType(): _INTEGER,
    LongType(): _INTEGER,
    DoubleType(): r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity",
    TimestampNTZType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}


def _try_cast_sql(field: StructField) -> str:
    return f"try_cast(`{field.name}` AS {field.dataType.simpleString()})"


def fields_match_schema(schema: StructType) -> Column:
    """Check that each field is empty or valid for its schema type. Fields must be strings without commas."""
    checked_fields = [field for field in schema if field.dataType in _PATTERNS]
    concat_sql = (
        f"concat_ws(',', {', '.join(f'`{field.name}`' for field in checked_fields)})"
    )
    pattern = ",".join(f"(?:{_PATTERNS[field.dataType]})?" for field in checked_fields)
    # The cast catches what the regex cannot: overflows and invalid dates such as February 30.
    range_checks = (
        f"(`{field.name}` = '' OR {_try_cast_sql(field)} IS NOT NULL)"
        for field in checked_fields
        if field.dataType != DoubleType()
    )
    return F.expr(
        " AND ".join([rf"{concat_sql} RLIKE r'\A{pattern}\z'", *range_checks])
    )


def cast_fields(schema: StructType, condition: str) -> dict[str, Column]:
    """Cast string fields to their schema types where ``condition`` holds. Other rows and empty strings yield null."""
    return {
        field.name: F.expr(
            f"if({condition} AND `{field.name}` != '', {_try_cast_sql(field)}, null)"
        )
        for field in schema
    }
