"""Join a large, skewed table to a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscore.operators.ordered import OrderedGroups


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_key: str,
    how: str = "inner",
    planned_on: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, otherwise a skew-aware shuffle join.

    Each hot key is split into ranges of the unique ``row_key``, and its lookup row is replicated to every range.
    See ``OrderedGroups.of`` for ``planned_on``.
    """
    if fits_broadcast(lookup_df):
        joined_df = df.join(F.broadcast(lookup_df), list(join_keys), how)
    else:
        joined_df = (
            OrderedGroups.of(df, join_keys, [row_key], planned_on=planned_on)
            .join(lookup_df, how)
            .rows()
        )
    return joined_df.select(*dict.fromkeys(df.columns + joined_df.columns))
