"""Streaming jobs over visits, which may arrive out of order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitscore.frames import cached, materialized
from habitscore.models.inference import SequenceModel
from habitscore.models.trees import TreeModel
from habitscore.operators.extracts import (
    filter_by_gyms,
    latest_visits,
    latest_first_window,
    filter_to_cutoff,
)
from habitscore.operators.ordered import unbounded_frame
from habitscore.operators.scaling import (
    statistics_to_scales,
    feature_statistics,
    step_values,
)
from habitscore.schema import PROBABILITIES
from habitscore.streaming.job import KeyedStreamJob


class RecentVisits(KeyedStreamJob):
    """Maintains each client's latest ``count`` visits, with ``row_number`` and the client's total ``visits``.

    State is stored in a table because a per-key stateful function would receive all rows for a hot key in one
    task, whereas a top-N window drops most of them before the shuffle.
    """

    source = "visits"

    def __init__(self, spark: SparkSession, folder: str, count: int):
        super().__init__(spark, folder, "recent", ["client_id"])
        self._count = count

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_to_cutoff(stream, None)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), materialized(
            batch_df.groupBy("client_id").agg(F.count("*").alias("visits"))
        ) as visit_counts:
            candidates = latest_visits(batch_df, self._count).join(
                visit_counts, "client_id"
            )
            if self.table.exists():
                combined_df = candidates.unionByName(self.table.look_up(visit_counts))
                total_visits = F.sum(F.expr("if(row_number = 1, visits, 0)")).over(
                    unbounded_frame(latest_first_window())
                )
                candidates = latest_visits(
                    combined_df.withColumn("visits", total_visits), self._count
                )
            super().store(candidates, batch_id)


class LiveScores(KeyedStreamJob):
    """Rescores a client with a sequence or tree model whenever one of their visits to the selected gyms arrives."""

    source = "visits"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: SequenceModel | TreeModel,
        gyms: DataFrame,
        gym_labels: Sequence[str],
        count: int | None = None,
    ):
        super().__init__(spark, folder, "scores", ["client_id"])
        self._model = model
        self._gyms = gyms
        self._gym_labels = gym_labels
        self._recent = RecentVisits(spark, folder, count or model.visits_needed)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_by_gyms(
            self._recent.prepare(stream), self._gyms, self._gym_labels
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._recent.deliver(batch_df, batch_id)
        updated_df = self._recent.table.last_written()
        latest_df = updated_df.filter("row_number = 1").select(
            "client_id", "visits", "visit_id", F.col("visit_date").alias("last_visit")
        )
        probabilities = self._model.score_clients(updated_df).select(
            "client_id", *PROBABILITIES
        )
        super().store(latest_df.join(probabilities, "client_id"), batch_id)


class StepStatistics(KeyedStreamJob):
    """Maintains the step scaler's statistics. The state is a count, mean, variance, minimum and maximum per feature."""

    source = "visits"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "statistics", ["feature"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return statistics_to_scales(feature_statistics(stream, step_values()))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace(batch_df, delivery=batch_id)
