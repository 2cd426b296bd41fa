"""Read the input tables from a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from habitscore.schema import TABLE_SCHEMAS, conform_to_schema


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet``, conforming it to ``schema`` or its declared schema.

    The stored schema is validated first, because reading with an explicit schema fills missing columns with nulls.
    """
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"),
        schema or TABLE_SCHEMAS[name],
        name,
    )
