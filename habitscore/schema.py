"""Declared table schemas and the feature lists that the models share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from habitscore.errors import SchemaError

CLASSES = (0, 1, 2)
PROBABILITIES = tuple(f"proba_{label}" for label in CLASSES)

MOVING_AVERAGES = (
    "mov_avg_skipped_days",
    "mov_avg_training_period_minute",
    "mov_avg_training_times_per_week",
    "mov_avg_client_week_discipline",
)
HABIT_FEATURES = (*MOVING_AVERAGES, "attendance_ratio")
DERIVED_FEATURES = (*HABIT_FEATURES, "gym_density")

# Model inputs in vector order: the tree models' unlagged features, then the network's time-step and static features.
BASE_FEATURES = (
    "age_at_enrollment",
    "gender",
    "hour",
    "year",
    "quarter",
    "month",
    "gym_id",
    *DERIVED_FEATURES,
)
STEP_FEATURES = ("hour", *MOVING_AVERAGES, "gym_density", "attendance_ratio")
STATIC_FEATURES = ("age_at_enrollment", "gym_id", "gender", "year", "quarter", "month")

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


VISITS_SCHEMA = _table(
    visit_id=_LONG,
    client_id=_LONG,
    visit_date=_TIME,
    age_at_enrollment=_DOUBLE,
    gender=_TEXT,
    hour=_INT,
    year=_INT,
    quarter=_INT,
    month=_INT,
    gym_id=_LONG,
    **dict.fromkeys(DERIVED_FEATURES, _DOUBLE),
    category_id=_INT,
)
KEYLESS_VISITS_SCHEMA = StructType(VISITS_SCHEMA.fields[1:])
CHECKINS_SCHEMA = _table(
    checkin_id=_LONG,
    client_id=_LONG,
    gym_id=_LONG,
    entered_at=_TIME,
    left_at=_TIME,
    received_at=_TIME,
    note=_TEXT,
)
MEMBERS_SCHEMA = _table(
    client_id=_LONG,
    age_at_enrollment=_DOUBLE,
    gender=_TEXT,
    home_gym_id=_LONG,
    enrolled_on=DateType(),
    category_id=_INT,
    remarks=_TEXT,
)
CLIENT_SCORES_SCHEMA = _table(
    client_id=_LONG, **dict.fromkeys(PROBABILITIES, _DOUBLE), inference_date=_TIME
)
VISIT_EXPORTS_SCHEMA = _table(line_id=_LONG, header_text=_TEXT, line_text=_TEXT)
GYMS_SCHEMA = _table(gym_id=_LONG, gym_label=_TEXT, gym_name=_TEXT)
SCALERS_SCHEMA = _table(
    feature=_TEXT, scaler=_TEXT, slot=_INT, mean=_DOUBLE, scale=_DOUBLE
)
NETWORK_SCHEMA = _table(tensor=_TEXT, shape=ArrayType(_INT), weights=ArrayType(_DOUBLE))

TABLE_SCHEMAS = {
    "visits": VISITS_SCHEMA,
    "checkins": CHECKINS_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "earlier_members": MEMBERS_SCHEMA,
    "client_scores": CLIENT_SCORES_SCHEMA,
    "visit_exports": VISIT_EXPORTS_SCHEMA,
    "gyms": GYMS_SCHEMA,
    "saved_scalers": SCALERS_SCHEMA,
    "saved_network": NETWORK_SCHEMA,
}


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select columns by name in schema order and cast them to the declared types. Other columns are dropped."""
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in actual_types]
    if missing:
        raise SchemaError(f"{table} lacks the columns {', '.join(missing)}")
    return df.select(
        *(
            (
                field.name
                if actual_types[field.name] == field.dataType
                else F.col(field.name).cast(field.dataType)
            )
            for field in schema
        )
    )
