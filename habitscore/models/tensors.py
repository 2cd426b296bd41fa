"""Serialize a network to and from a DataFrame with one row per tensor."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from habitscore.errors import SavedStateError
from habitscore.frames import create_small_dataframe
from habitscore.models.network import Layout, Network
from habitscore.schema import NETWORK_SCHEMA


def network_to_rows(network: Network) -> list[tuple]:
    return [
        (name, tensor.shape, tensor.ravel()) for name, tensor in network.tensors.items()
    ]


def network_to_df(spark: SparkSession, network: Network) -> DataFrame:
    return create_small_dataframe(spark, network_to_rows(network), NETWORK_SCHEMA)


def read_network(tensors_df: DataFrame, layout: Layout) -> Network:
    """Load a network from a DataFrame of its tensors."""
    return network_from_rows(
        tensors_df.select(*NETWORK_SCHEMA.names).take(len(layout.shapes) + 1), layout
    )


def network_from_rows(rows: Sequence[Sequence], layout: Layout) -> Network:
    """Rebuild a network from the output of ``network_to_rows``.

    Raises ``SavedStateError`` if a tensor is missing, has the wrong shape or contains non-finite values.
    """
    shapes = layout.shapes
    names = [name for name, _, _ in rows]
    if sorted(map(str, names)) != sorted(shapes):
        raise SavedStateError(
            f"the network needs the tensors {list(shapes)}, not {names}"
        )
    tensors = {}
    for name, shape, weights in rows:
        tensors[name] = values = np.array(weights or [], dtype=float)
        if tuple(shape or ()) != shapes[name] or values.size != math.prod(shapes[name]):
            raise SavedStateError(
                f"{name} must have the shape {shapes[name]}, not {shape} with {values.size} weights"
            )
        if not np.isfinite(values).all():
            raise SavedStateError(f"{name} has weights that are not finite")
    return Network(layout, np.concatenate([tensors[name] for name in shapes]))
