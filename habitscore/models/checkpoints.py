"""End-of-epoch checkpoints for sequence model training."""

from dataclasses import dataclass
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from habitscore.frames import create_small_dataframe
from habitscore.models.inference import SequenceModel
from habitscore.models.network import Network
from habitscore.models.store import model_metadata, restore_model
from habitscore.models.tensors import read_network, network_to_rows
from habitscore.models.training import FitMetrics, TrainingState
from habitscore.operators.scaling import Scalers
from habitscore.schema import NETWORK_SCHEMA
from habitscore.sources.versions import VersionedFolder

_PARTS = ("network", "gradient_mean", "gradient_square")
_TENSORS_SCHEMA = StructType([StructField("part", StringType()), *NETWORK_SCHEMA])

HISTORY_SCHEMA = "epoch int, attempt int, examples long, start_loss double, loss double, accuracy double, kept_share double"


class Epoch(NamedTuple):
    """One row of training history. ``attempt`` counts how often the run has started; see ``TrainingState`` for the rest."""

    epoch: int
    attempt: int
    examples: int
    start_loss: float
    loss: float
    accuracy: float
    kept_share: float


@dataclass(frozen=True)
class Checkpoint:
    """The state needed to resume training with the same results as an uninterrupted run."""

    state: TrainingState
    scalers: Scalers
    history: list[Epoch]

    @property
    def model(self) -> SequenceModel:
        return SequenceModel(self.state.network, self.scalers)

    def save(self, folder: VersionedFolder, settings: dict[str, Any]) -> None:
        network = self.state.network
        vectors = zip(_PARTS, (network.weights, *self.state.moments), strict=True)
        rows = [
            (part, *row)
            for part, vector in vectors
            for row in network_to_rows(Network(network.layout, vector))
        ]
        folder.save(
            create_small_dataframe(folder.spark, rows, _TENSORS_SCHEMA),
            settings=settings,
            history=self.history,
            updates=self.state.updates,
            **model_metadata(self.model),
        )

    @classmethod
    def load(cls, folder: VersionedFolder, settings: dict[str, Any]) -> Self | None:
        """Load the latest complete checkpoint, or return ``None`` if there is none."""
        version = folder.resume(settings)
        if version is None:
            return None
        weights, *moments = (
            folder.read(version).filter(F.col("part") == part) for part in _PARTS
        )
        model = restore_model(weights, version.notes)
        history = list(map(Epoch._make, version.notes["history"]))
        state = TrainingState(
            model.network,
            np.array(
                [
                    read_network(moment, model.network.layout).weights
                    for moment in moments
                ]
            ),
            version.notes["updates"],
            FitMetrics(history[-1].loss, history[-1].accuracy),
        )
        return cls(state, model.scalers, history)
