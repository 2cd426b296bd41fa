"""Streaming jobs over the score history."""

from pyspark.sql import DataFrame, SparkSession

from habitscore.operators.metrics import confusion_counts
from habitscore.operators.scores import usable_scores, with_member_labels
from habitscore.streaming.job import KeyedStreamJob, deduplicate_stream


class RunConfusionMatrix(KeyedStreamJob):
    """Maintains a confusion matrix per scoring run. Uses no watermark, as duplicates and late scores can arrive at any time."""

    source = "client_scores"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, members: DataFrame):
        super().__init__(
            spark, folder, "counts", ["inference_date", "label", "prediction"]
        )
        self._members = members

    def prepare(self, stream: DataFrame) -> DataFrame:
        scores = deduplicate_stream(
            usable_scores(stream), ["client_id", "inference_date"]
        )
        labelled_df = with_member_labels(scores, self._members)
        return confusion_counts(labelled_df, ["inference_date"]).withColumnRenamed(
            "rows", "clients"
        )
