"""Run network inference on a DataFrame of examples, one Arrow batch at a time."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from habitscore.models.network import Network
from habitscore.operators.extracts import client_histories
from habitscore.operators.scaling import Scalers
from habitscore.operators.sequences import client_examples, visit_examples
from habitscore.schema import PROBABILITIES

# Splits a batch into (network, rows to score) pairs.
Assignment = Callable[[pa.RecordBatch], Iterable[tuple[Network, pa.RecordBatch]]]


def to_dense_array(column: pa.Array) -> np.ndarray:
    """Convert a non-empty column of numbers or equal-length lists to an array with one axis per nesting level."""
    if not pa.types.is_list(column.type):
        return column.to_numpy()
    values = to_dense_array(column.flatten())
    return values.reshape(len(column), -1, *values.shape[1:])


def _predict_probabilities(
    examples: DataFrame, keep_cols: Sequence[str], assign_networks: Assignment
) -> DataFrame:
    keep_cols = list(keep_cols)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for network, rows in assign_networks(batch):
                probabilities = np.exp(
                    network.log_probabilities(
                        to_dense_array(rows["static"]), to_dense_array(rows["steps"])
                    )
                )
                yield pa.record_batch(
                    [*rows.select(keep_cols).columns, *probabilities.T],
                    names=[*keep_cols, *PROBABILITIES],
                )

    input_df = examples.select(*keep_cols, "static", "steps")
    probability_fields = [StructField(name, DoubleType()) for name in PROBABILITIES]
    return input_df.mapInArrow(
        predict, StructType([*input_df.schema[: len(keep_cols)], *probability_fields])
    )


def with_probabilities(
    examples: DataFrame, network: Network, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` followed by the predicted class probabilities for each example."""
    return _predict_probabilities(examples, keep_cols, lambda batch: [(network, batch)])


def with_group_probabilities(
    examples: DataFrame,
    networks: Mapping[str, Network],
    group_col: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Score each example with the network named in ``group_col``, in one pass. Unmatched examples are dropped."""

    def assign_networks(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[Network, pa.RecordBatch]]:
        for name in batch[group_col].unique():
            yield networks[name.as_py()], batch.filter(pc.equal(batch[group_col], name))

    return _predict_probabilities(
        examples.filter(F.col(group_col).isin(*networks)),
        [*keep_cols, group_col],
        assign_networks,
    )


@dataclass(frozen=True)
class SequenceModel:
    """A network and the scalers used to preprocess its inputs."""

    network: Network
    scalers: Scalers

    @property
    def length(self) -> int:
        return self.network.layout.length

    @property
    def visits_needed(self) -> int:
        """The number of recent visits needed for a client's latest sequence. The oldest visit yields no time step."""
        return self.length + 1

    def score_visits(self, visits: DataFrame) -> DataFrame:
        """Predict class probabilities for the sequence starting at each visit by a known client."""
        examples = visit_examples(
            client_histories(visits, after=self.length - 1), self.scalers, self.length
        )
        return with_probabilities(examples, self.network, ["visit_id", "client_id"])

    def score_clients(
        self, recent_visits: DataFrame, by: Sequence[str] = ("client_id",)
    ) -> DataFrame:
        """Return each client's ``last_visit`` and the class probabilities predicted from their latest visits."""
        examples = client_examples(recent_visits, self.scalers, self.length, by=by)
        return with_probabilities(examples, self.network, [*by, "last_visit"])
