"""Read and write the model directory, the only state shared between run modes.

::

    <model_dir>/<label>/trees/<family>/     a refitted ensemble and its report
    <model_dir>/<label>/trees/serving/      a pointer to the ensemble used for scoring
    <model_dir>/<label>/scalers/            the scalers most recently fitted in training
    <model_dir>/<label>/network/            trained or fine-tuned weights, with their scalers
    <model_dir>/<label>/gym_networks/       weights fine-tuned per gym label
    <model_dir>/<label>/starting_network/   the best network from a layout search

Each of these is a versioned folder, so an interrupted save leaves the previous version intact.
"""

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from habitscore.concurrency import run_concurrently
from habitscore.errors import SavedStateError
from habitscore.frames import create_small_dataframe
from habitscore.models.inference import SequenceModel
from habitscore.models.network import Layout, Network
from habitscore.models.tensors import (
    network_from_rows,
    network_to_df,
    read_network,
    network_to_rows,
)
from habitscore.models.trees import MODEL_FAMILIES, TreeModel
from habitscore.operators.lags import Lags
from habitscore.operators.scaling import Scale, Scalers
from habitscore.schema import NETWORK_SCHEMA
from habitscore.sources.versions import Version, VersionedFolder

_GYM_NETWORKS_SCHEMA = StructType(
    [StructField("gym_label", StringType()), *NETWORK_SCHEMA]
)


def model_metadata(model: SequenceModel) -> dict[str, Any]:
    """Return the layout and scalers that must be committed with a network's weights to make them usable."""
    return {"layout": asdict(model.network.layout), "scalers": model.scalers.scales}


def _digest(model: SequenceModel) -> str:
    return hashlib.sha256(
        json.dumps(model_metadata(model)).encode() + model.network.weights.tobytes()
    ).hexdigest()


def _parse_layout(metadata: Mapping[str, Any]) -> Layout:
    return Layout(**metadata["layout"])


def _parse_scalers(metadata: Mapping[str, Any]) -> Scalers:
    return Scalers(map(Scale._make, metadata["scalers"]))


def restore_model(tensors_df: DataFrame, metadata: Mapping[str, Any]) -> SequenceModel:
    """Rebuild a sequence model from its saved tensors and ``model_metadata``."""
    return SequenceModel(
        read_network(tensors_df, _parse_layout(metadata)), _parse_scalers(metadata)
    )


class ModelStore:
    """Saves and loads the models for one label."""

    def __init__(self, spark: SparkSession, model_dir: str, label: str):
        self._spark = spark
        self._path = f"{model_dir}/{label}"

    def _folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self._spark, f"{self._path}/{name}")

    def save_trees(self, model: TreeModel, report: Mapping[str, Any]) -> Version:
        """Replace the saved model of this family. Scoring is not affected until ``serve_trees`` is called."""

        def write(path: str) -> None:
            save_tasks = [
                partial(stage.save, f"{path}/stage-{i}")
                for i, stage in enumerate(model.stages)
            ]
            run_concurrently(self._spark, save_tasks)

        metadata = {
            "family": model.family,
            "lags": asdict(model.lags),
            "stages": len(model.stages),
            "report": report,
        }
        return self._folder(f"trees/{model.family}").commit(write, **metadata)

    def serve_trees(self, version: Version) -> None:
        """Promote a version returned by ``save_trees`` to be the model used for scoring."""
        self._folder("trees/serving").commit(
            family=version.notes["family"], version=version.name
        )

    def load_trees(self, family: str | None = None) -> TreeModel:
        """Load the serving model, or the latest saved model of ``family`` if one is given."""
        if family is None:
            serving = self._folder("trees/serving").require_latest().notes
            version = self._folder(f"trees/{serving['family']}").require(
                serving["version"]
            )
        else:
            version = self._folder(f"trees/{family}").require_latest()
        family = version.notes["family"]
        model_cls = (
            GBTClassificationModel
            if MODEL_FAMILIES[family].boosted
            else RandomForestClassificationModel
        )
        load_tasks = [
            partial(model_cls.load, f"{version.path}/stage-{i}")
            for i in range(version.notes["stages"])
        ]
        return TreeModel(
            family,
            Lags(**version.notes["lags"]),
            run_concurrently(self._spark, load_tasks),
        )

    def save_scalers(self, scales_df: DataFrame) -> DataFrame:
        """Replace the saved scalers and return them as read back from storage."""
        folder = self._folder("scalers")
        return folder.read(folder.save(scales_df))

    def load_scalers(self) -> Scalers:
        return Scalers.from_table(self._folder("scalers").read())

    def save_sequence_model(self, model: SequenceModel) -> None:
        self._folder("network").save(
            network_to_df(self._spark, model.network), **model_metadata(model)
        )

    def load_sequence_model(self, gym_label: str | None = None) -> SequenceModel:
        """Load the shared base model, or the copy fine-tuned for ``gym_label`` if one is given."""
        folder = self._folder("network" if gym_label is None else "gym_networks")
        version = folder.require_latest()
        tensors_df = folder.read(version)
        if gym_label is not None:
            tensors_df = tensors_df.filter(F.col("gym_label") == gym_label)
        return restore_model(tensors_df, version.notes)

    def save_gym_networks(
        self, base_model: SequenceModel, batches: Iterable[Mapping[str, Network]]
    ) -> None:
        """Write fine-tuned copies of ``base_model``, one batch of gym labels at a time, in a single commit.

        The label is stored as a column rather than a directory name because labels may differ only in case or
        whitespace. If there are no batches, an empty table is saved.
        """

        def write(path: str) -> None:
            create_small_dataframe(self._spark, [], _GYM_NETWORKS_SCHEMA).write.parquet(
                path
            )
            for networks in batches:
                rows = [
                    (label, *row)
                    for label, network in networks.items()
                    for row in network_to_rows(network)
                ]
                create_small_dataframe(
                    self._spark, rows, _GYM_NETWORKS_SCHEMA
                ).write.mode("append").parquet(path)

        metadata = {
            "schema": _GYM_NETWORKS_SCHEMA.jsonValue(),
            "parent": _digest(base_model),
            **model_metadata(base_model),
        }
        self._folder("gym_networks").commit(write, **metadata)

    def load_gym_networks(
        self, base_model: SequenceModel, gym_labels: Sequence[str]
    ) -> dict[str, Network]:
        """Load the fine-tuned network for each of ``gym_labels``, falling back to the network of ``base_model``."""
        folder = self._folder("gym_networks")
        layout = base_model.network.layout
        version = folder.require_latest()
        if version.notes["parent"] != _digest(base_model):
            raise SavedStateError(
                f"the networks in {folder.path} belong to another model; tune them again"
            )
        tensors_by_label = defaultdict(list)
        for label, *tensor in (
            folder.read(version).filter(F.col("gym_label").isin(*gym_labels)).collect()
        ):
            tensors_by_label[label].append(tensor)
        tuned_networks = {
            label: network_from_rows(rows, layout)
            for label, rows in tensors_by_label.items()
        }
        return dict.fromkeys(gym_labels, base_model.network) | tuned_networks

    def save_starting_network(self, network: Network) -> None:
        self._folder("starting_network").save(
            network_to_df(self._spark, network), layout=asdict(network.layout)
        )

    def load_starting_network(self) -> Network:
        folder = self._folder("starting_network")
        version = folder.require_latest()
        return read_network(folder.read(version), _parse_layout(version.notes))
