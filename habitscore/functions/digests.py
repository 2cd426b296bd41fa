"""Checksums for detecting changes to rows without storing them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_digest(*col_names: str) -> Column:
    """Aggregate the given columns into a checksum that ignores row order but counts duplicate rows."""
    # Spark's hash functions skip nulls, so include null flags to distinguish which column a value is in.
    row_hash = F.xxhash64(*col_names, *map(F.isnull, col_names))
    return F.sum(row_hash.cast("decimal(20, 0)")).cast("string")
