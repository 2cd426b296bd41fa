"""Deterministic randomization that depends only on a key and a seed, never on row order or cluster size."""

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 2022
_SWAP_PASSES = 16


def seeded_hash(col_name: str, seed: int) -> Column:
    """Return a seeded, uniformly distributed 64-bit hash of the column."""
    return F.xxhash64(F.lit(seed), col_name)


def with_permutation(
    df: DataFrame, input_col: str, output_col: str, size: int, seed: int
) -> DataFrame:
    """Apply a pseudo-random permutation to the indices 0 to ``size - 1``, without a sort or a join.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs up the indices, and a
    hash shared by both indices in a pair determines whether they are swapped.
    """
    rng = random.Random(seed)
    df = df.withColumn(output_col, F.col(input_col).cast("long"))
    for _ in range(_SWAP_PASSES if size > 1 else 0):
        partner = f"pmod({rng.randrange(size)}L - `{output_col}`, {size:d}L)"
        should_swap = (
            f"xxhash64({rng.getrandbits(63)}L, greatest(`{output_col}`, {partner})) < 0"
        )
        df = df.withColumn(
            output_col, F.expr(f"if({should_swap}, {partner}, `{output_col}`)")
        )
    return df
