"""Jobs that append scoring runs to the history and maintain each client's current score."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from habitscore.frames import materialized
from habitscore.operators.scores import (
    current_scores,
    newer_scores,
    with_inference_date,
)
from habitscore.sources.database import DatabaseScoreHistory
from habitscore.sources.history import ScoreHistory
from habitscore.sources.keyed import KeyedTable
from habitscore.sources.workspace import materialize


def publish_scores(
    scores: DataFrame,
    history: ScoreHistory | DatabaseScoreHistory,
    run_time: datetime | None,
    unstored: Sequence[str] = (),
) -> DataFrame:
    """Timestamp a run's scores, append them to the history, and return them. ``unstored`` columns are not appended.

    Scores are materialized before the append, so a model failure leaves no partial results in the history.
    """
    run_scores = materialize(with_inference_date(scores, run_time), "scoring-run")
    history.append(run_scores.drop(*unstored))
    return run_scores


class CurrentScores:
    """A stored table with each client's latest valid score and its ``predicted_class``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["client_id"])

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of score history rows. Idempotent and safe for out-of-order batches."""
        latest_scores = current_scores(batch).withColumnRenamed(
            "prediction", "predicted_class"
        )
        if not self._table.exists():
            self._table.upsert(latest_scores)
            return
        with materialized(latest_scores):
            self._table.upsert(
                newer_scores(self._table.look_up(latest_scores), latest_scores)
            )

    def read(self) -> DataFrame:
        return self._table.read()
