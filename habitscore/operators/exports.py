"""Parse exported query results: comma-separated lines, each with its own header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from habitscore.functions.missing import nans_to_null
from habitscore.functions.parsing import fields_match_schema, cast_fields
from habitscore.schema import VISITS_SCHEMA

_EXPORT_SCHEMA = StructType(
    [field for field in VISITS_SCHEMA if field.name != "visit_id"]
)
EXPORTED_COLUMNS = tuple(_EXPORT_SCHEMA.names)


def _valid_header_expr() -> str:
    """Build a SQL predicate that checks each visit column appears exactly once in the header.

    Occurrences are only counted if the header contains duplicate names.
    """
    required_cols = ", ".join(map(repr, EXPORTED_COLUMNS))
    num_required = len(EXPORTED_COLUMNS)
    occurrences = rf"regexp_count(header_text, r'(?:\A|,)(?:{'|'.join(EXPORTED_COLUMNS)})(?=,|\z)')"
    return f"""size(array_intersect(names, array({required_cols}))) <=> {num_required}
        AND (size(array_distinct(names)) = size(names) OR {occurrences} = {num_required})"""


def _with_status(exports: DataFrame) -> DataFrame:
    split_df = exports.selectExpr(
        "*", "split(header_text, ',') AS names", "split(line_text, ',') AS fields"
    )
    fields_df = split_df.selectExpr(
        "*",
        *(
            f"get(fields, int(array_position(names, '{name}')) - 1) AS `{name}`"
            for name in EXPORTED_COLUMNS
        ),
    )
    status = (
        F.when(~F.expr(_valid_header_expr()), "bad_header")
        .when(F.expr("line_text IS NULL OR size(fields) != size(names)"), "bad_width")
        .when(~fields_match_schema(_EXPORT_SCHEMA), "bad_value")
        .when(F.col("client_id") == "", "no_client")
        .otherwise("ok")
    )
    return fields_df.select(*exports.columns, status.alias("status"), *EXPORTED_COLUMNS)


def parse_exports(exports: DataFrame) -> DataFrame:
    """Add a validation ``status`` and parse ``ok`` lines into typed visit columns. Rejected lines keep their raw text.

    Fields are matched by header name. Invalid lines never raise an error; they get the first status that applies:
    ``bad_header`` (a visit column is missing or duplicated), ``bad_width``, ``bad_value`` or ``no_client``.
    """
    num_partitions = exports.rdd.getNumPartitions()
    parallelism = exports.sparkSession.sparkContext.defaultParallelism
    if num_partitions < parallelism:
        exports = exports.repartition(parallelism, "line_id")
        num_partitions = parallelism
    # The coalesce moves no data. It is a codegen barrier between validation and casting, because a single generated
    # method for both would be too large for the JVM to compile.
    validated_df = _with_status(exports).coalesce(num_partitions)
    raw_text_cols = {
        name: F.expr(f"if(status = 'ok', null, {name})")
        for name in ("header_text", "line_text")
    }
    return nans_to_null(
        validated_df.withColumns(
            {**cast_fields(_EXPORT_SCHEMA, "status = 'ok'"), **raw_text_cols}
        )
    )
