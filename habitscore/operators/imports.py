"""Assign stable surrogate keys to visits imported without a row key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscore.functions.missing import nans_to_null
from habitscore.operators.ordered import OrderedGroups
from habitscore.schema import KEYLESS_VISITS_SCHEMA, VISITS_SCHEMA, conform_to_schema
from habitscore.sources.workspace import materialize

_MAX_COPIES_PER_BATCH = 10_000
# Rows with up to this many copies are exploded within their partition, without another shuffle.
_SMALL_COPY_COUNT = 100
# Storing a digest's first 30 hex digits as two integers preserves its sort order and uses a quarter of the space.
_DIGEST_PARTS = {
    "digest_high": "substring(digest, 1, 15)",
    "digest_low": "substring(digest, 16, 15)",
}


def find_new_visits(source_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Return the multiset difference of ``source_df`` and ``existing_df``, with new visit ids.

    Ids continue from the highest existing id, in row hash order. Duplicate rows are separate visits. They are
    counted before the shuffle, and large counts are exploded across multiple tasks.
    """
    columns = KEYLESS_VISITS_SCHEMA.names
    df = nans_to_null(
        conform_to_schema(source_df, KEYLESS_VISITS_SCHEMA, "the source")
    ).withColumn("copies", F.lit(1))
    max_id = 0
    if existing_df is not None:
        df = df.union(existing_df.select(*columns, F.lit(-1)))
        max_id = existing_df.agg(F.max("visit_id")).first()[0] or 0
    new_df = (
        df.groupBy(columns).agg(F.sum("copies").alias("copies")).filter("copies > 0")
    )
    row_json = F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))
    digest_exprs = (
        f"bigint(conv({digits}, 16, 10)) AS {name}"
        for name, digits in _DIGEST_PARTS.items()
    )
    hashed_df = new_df.withColumn("digest", F.sha2(row_json, 256)).selectExpr(
        *columns, "copies", *digest_exprs
    )
    new_df = materialize(hashed_df, "unseen-visits")
    id_ranges = (
        OrderedGroups.of(new_df, [], list(_DIGEST_PARTS))
        .with_running(sums={"last": F.col("copies")}, minima={})
        .rows()
        .drop(*_DIGEST_PARTS)
        .selectExpr(
            "*",
            f"explode(sequence(last - copies + 1, last, {_MAX_COPIES_PER_BATCH})) AS first",
        )
    )
    has_many_copies = F.col("copies") > _SMALL_COPY_COUNT
    if not new_df.filter(has_many_copies).isEmpty():
        id_ranges = id_ranges.filter(~has_many_copies).union(
            id_ranges.filter(has_many_copies).repartition("first")
        )
    return (
        id_ranges.selectExpr(
            *columns,
            f"explode(sequence(first, least(first + {_MAX_COPIES_PER_BATCH - 1}, last))) AS number",
        )
        .withColumn("visit_id", F.col("number") + max_id)
        .select(VISITS_SCHEMA.names)
    )
