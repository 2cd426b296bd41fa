"""Train/test splits, folds and batches. Assignments are deterministic regardless of row order and cluster size."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitscore.functions.shuffling import SEED, seeded_hash, with_permutation
from habitscore.operators.extracts import VISIT_ORDER
from habitscore.operators.ordered import OrderedGroups
from habitscore.sources.workspace import materialize

TEST_FRACTION = 0.2
NUM_FOLDS = 5
SPLIT_NAMES = ("train", "test")

_EXAMPLE_ORDER = ("client_id", *VISIT_ORDER)


def client_strata(labelled: DataFrame) -> DataFrame:
    """Return one row per client with their visit count and the label of their latest visit as ``stratum``.

    Using one stratum per client prevents a client whose label changed from appearing in both train and test sets.
    """
    return labelled.groupBy("client_id").agg(
        F.max_by("category_id", F.struct(*VISIT_ORDER)).alias("stratum"),
        F.count("*").alias("visits"),
    )


def holdout_quotas(sizes: Mapping[int, int], share: float) -> dict[int, int]:
    """Allocate test clients (``share`` of the total, rounded up) across strata by the largest remainder method."""
    if not 0 <= share < 1:
        raise ValueError(f"the test share must be at least 0 and below 1, not {share}")
    num_clients = sum(sizes.values())
    test_size = math.ceil(num_clients * Fraction(str(share)))
    quotas = {
        stratum: size * test_size // num_clients for stratum, size in sizes.items()
    }
    by_remainder = sorted(
        sizes,
        key=lambda stratum: (-(sizes[stratum] * test_size % num_clients), stratum),
    )
    for stratum in by_remainder[: test_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def _lookup_by_stratum(values: Mapping[int, int]) -> Column:
    cases = (
        F.when(F.col("stratum") == stratum, value) for stratum, value in values.items()
    )
    return F.coalesce(*cases, F.lit(0)).cast("long")


def _shuffled_clients(
    labelled: DataFrame, seed: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return clients with a 1-based pseudo-random rank (``place``) within their stratum, and the stratum sizes."""
    clients = materialize(client_strata(labelled), "clients").withColumn(
        "draw", seeded_hash("client_id", seed)
    )
    sizes = dict(clients.groupBy("stratum").count().collect())
    strata = OrderedGroups.of(
        clients, ["stratum"], ["draw", "client_id"], size=sum(sizes.values())
    )
    return strata.with_counts(position="place").rows().drop("draw"), sizes


def stratified_split(
    labelled: DataFrame, share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return one row per client with a train/test ``side``. Each stratum gets exactly its quota of test clients."""
    clients, sizes = _shuffled_clients(labelled, seed)
    return (
        clients.withColumn(
            "stratum_test_clients", _lookup_by_stratum(holdout_quotas(sizes, share))
        )
        .withColumn(
            "side", F.expr("if(place <= stratum_test_clients, 'test', 'train')")
        )
        .drop("place")
    )


def stable_split(
    labelled: DataFrame, share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return one row per client with a train/test ``side`` based on a hash of the ID. Split sizes are approximate."""
    threshold = min(int((Fraction(str(share)) - Fraction(1, 2)) * 2**64), 2**63 - 1)
    split_expr = F.when(seeded_hash("client_id", seed) < threshold, "test").otherwise(
        "train"
    )
    return client_strata(labelled).withColumn("side", split_expr)


def client_folds(
    labelled: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Return one row per client with a ``fold``, assigned round-robin within each stratum."""
    clients, sizes = _shuffled_clients(labelled, seed)
    return (
        clients.withColumn("stratum_clients", _lookup_by_stratum(sizes))
        .withColumn("fold", F.expr(f"int((place - 1) % {folds:d})"))
        .drop("place")
    )


def _ranked_in_class(labelled: DataFrame) -> DataFrame:
    class_groups = OrderedGroups.of(labelled, ["category_id"], _EXAMPLE_ORDER)
    return class_groups.with_counts(position="class_rank", size="class_visits").rows()


def _fold_of(rank_expr: str, folds: int) -> Column:
    return F.expr(f"int(({rank_expr} - 1) * {folds:d} div class_visits)")


def with_visit_folds(labelled: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Add ``class_rank`` and ``fold``, splitting each class evenly into contiguous folds in client and time order."""
    return (
        _ranked_in_class(labelled)
        .withColumn("fold", _fold_of("class_rank", folds))
        .drop("class_visits")
    )


def fold_starts(
    labelled: DataFrame, folds: int = NUM_FOLDS
) -> list[tuple[int, int, list[str]]]:
    """Return (fold, class, first key) for each ``with_visit_folds`` fold after fold 0. Only key columns are ranked."""
    keys = labelled.select("category_id", *_EXAMPLE_ORDER)
    fold = _fold_of("class_rank", folds)
    first_rows = _ranked_in_class(keys).filter(
        (fold > 0) & (fold > _fold_of("class_rank - 1", folds))
    )
    # Collect keys as strings to preserve dates that Python cannot represent.
    starts = first_rows.select(
        fold,
        "category_id",
        F.array(*(F.col(name).cast("string") for name in _EXAMPLE_ORDER)),
    )
    return [tuple(row) for row in starts.collect()]


def visit_fold(
    labelled: DataFrame,
    folds: int = NUM_FOLDS,
    starts: Sequence[Sequence] | None = None,
) -> Column:
    """Return the ``fold`` of ``with_visit_folds`` as a column expression, to avoid shuffling wide rows.

    The expression compares each visit with its class's ``fold_starts``. Pass them as ``starts`` if already computed.
    """
    starts = fold_starts(labelled, folds) if starts is None else starts
    sort_key = F.struct(*_EXAMPLE_ORDER)
    key_type = labelled.select(*_EXAMPLE_ORDER).schema.simpleString()
    cases = (
        F.when(
            (F.col("category_id") == label)
            & (sort_key >= F.struct(*map(F.lit, start_key)).cast(key_type)),
            fold,
        )
        for fold, label, start_key in sorted(starts, reverse=True)
    )
    return F.coalesce(*cases, F.lit(0))


def with_batches(visits: DataFrame, batch_size: int, seed: int = SEED) -> DataFrame:
    """Batch visits in client and time order. Add ``batch``, ``slot`` (offset) and ``turn`` (shuffled batch order)."""
    num_visits = visits.count()
    num_batches = (num_visits + batch_size - 1) // batch_size
    numbered = (
        OrderedGroups.of(visits, [], _EXAMPLE_ORDER, size=num_visits)
        .with_counts(position="place")
        .rows()
    )
    batched = numbered.withColumns(
        {
            "batch": F.expr(f"(place - 1) div {batch_size:d}"),
            "slot": F.expr(f"int((place - 1) % {batch_size:d})"),
        }
    )
    return with_permutation(batched.drop("place"), "batch", "turn", num_batches, seed)
