"""Streaming jobs over the check-in log.

Records can be redelivered or arrive arbitrarily late, so no watermark is set and Spark's state store retains
every check-in id on disk.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from habitscore.frames import materialized
from habitscore.operators.checkins import GYM_HOUR_KEYS, checkin_status, with_hour_start
from habitscore.operators.habits import MOVING_AVG_SPAN, STAY_COLUMNS, dated_stays
from habitscore.schema import CHECKINS_SCHEMA
from habitscore.streaming.digests import build_digests, merge, with_current_habits
from habitscore.streaming.job import KeyedStreamJob, StreamJob, deduplicate_stream

_INGESTED_SCHEMA = StructType(
    [
        *CHECKINS_SCHEMA,
        StructField("status", StringType()),
        StructField("table", StringType()),
    ]
)


class CheckinIngest(StreamJob):
    """Appends deduplicated check-ins with their ``status``: valid rows to ``checkins``, invalid rows to ``quarantine``.

    The two tables are partitions of one Parquet sink, so Spark commits each micro-batch to both atomically.
    """

    source = "checkins"

    def prepare(self, stream: DataFrame) -> DataFrame:
        validated_df = deduplicate_stream(stream, ["checkin_id"]).withColumn(
            "status", checkin_status()
        )
        return validated_df.withColumn(
            "table", F.expr("if(status = 'ok', 'checkins', 'quarantine')")
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return (
            writer.format("parquet")
            .partitionBy("table")
            .option("path", f"{self.folder}/stored")
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(_INGESTED_SCHEMA).parquet(f"{self.folder}/stored")

    def checkins(self) -> DataFrame:
        """Return the valid check-ins ingested so far, in the source schema."""
        return (
            self.result()
            .filter(F.col("table") == "checkins")
            .select(CHECKINS_SCHEMA.names)
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid check-ins, with the rejection reason in ``status``."""
        return self.result().filter(F.col("table") == "quarantine").drop("table")


class GymDensity(KeyedStreamJob):
    """Maintains entry counts per gym and clock hour. Each micro-batch upserts only the hours that it changes."""

    source = "checkins"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "counts", GYM_HOUR_KEYS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        entries = deduplicate_stream(
            with_hour_start(stream).select("checkin_id", *GYM_HOUR_KEYS).dropna(),
            ["checkin_id"],
        )
        return entries.groupBy(*GYM_HOUR_KEYS).agg(F.count("*").alias("gym_density"))


class ClientHabits(KeyedStreamJob):
    """Maintains each client's current habit features along with the digest they are computed from."""

    source = "checkins"

    def __init__(self, spark: SparkSession, folder: str, span: int = MOVING_AVG_SPAN):
        super().__init__(spark, folder, "features", ["client_id"])
        self._span = span

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            dated_stays(stream.select(*STAY_COLUMNS)), ["checkin_id"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch: build_digests reads it twice, but the stateful deduplication must run only once.
        with materialized(batch_df), materialized(
            build_digests(batch_df, self._span)
        ) as incoming_df:
            digests = (
                merge(incoming_df, self.table.look_up(incoming_df), self._span)
                if self.table.exists()
                else incoming_df
            )
            super().store(with_current_habits(digests, self._span), batch_id)

    def result(self) -> DataFrame:
        return super().result().drop("recent", "days")
