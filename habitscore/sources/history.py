"""The append-only score history, stored as a Parquet folder."""

from pyspark.sql import DataFrame, SparkSession

from habitscore.errors import SchemaError
from habitscore.schema import CLIENT_SCORES_SCHEMA
from habitscore.sources.files import Folder


def validate_score_schema(df: DataFrame, source_name: str) -> None:
    """Raise ``SchemaError`` if column names or types differ from the score schema. Column order is ignored."""
    expected = {
        field.name: field.dataType.simpleString() for field in CLIENT_SCORES_SCHEMA
    }
    if sorted(df.dtypes) != sorted(expected.items()):
        raise SchemaError(
            f"{source_name} has the columns {dict(df.dtypes)}, but scores have {expected}"
        )


class ScoreHistory:
    """An append-only table of all tree and sequence model scores. Rows are never updated or merged."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def append(self, scores: DataFrame) -> None:
        """Append scores as new files, creating the table if it is missing."""
        validate_score_schema(scores, "the batch")
        if Folder(self._spark, self.path).has_data():
            validate_score_schema(self._spark.read.parquet(self.path), self.path)
        scores.select(CLIENT_SCORES_SCHEMA.names).write.mode("append").parquet(
            self.path
        )

    def read(self) -> DataFrame:
        return self._spark.read.schema(CLIENT_SCORES_SCHEMA).parquet(self.path)
