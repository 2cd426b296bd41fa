"""Parquet tables that support upserts."""

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitscore.sources.versions import Version, VersionedFolder

# Compaction rewrites the snapshot only once the deltas reach this fraction of its size.
_COMPACTION_THRESHOLD = 0.25

BUCKET_BYTES_KEY = "spark.habitscore.bucketBytes"
_DEFAULT_BUCKET_BYTES = 32 << 20
_BUCKET_COLUMN = "key_bucket"


def _is_insert_only(deltas: Sequence[Version]) -> bool:
    return all(delta.notes.get("only_new_keys") for delta in deltas)


class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows for the incoming keys.

    An upsert writes only its own rows, as a delta version, so its cost scales with the change rather than the table,
    and an interrupted write leaves the table unchanged. Reads merge the deltas with the latest full snapshot. Once
    ``max_changes`` deltas accumulate, the next upsert first compacts them into one delta, or into a new snapshot if
    they are large.

    Compacted data is also hash-partitioned by key, so a lookup reads only the buckets that contain its keys.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_changes: int = 8
    ):
        self.keys = list(keys)
        self._folder = VersionedFolder(spark, path)
        self._max_changes = max_changes

    def exists(self) -> bool:
        return self._folder.latest() is not None

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the latest commit."""
        return self._folder.notes()

    def _live_versions(self) -> list[Version]:
        """Return the latest snapshot and the deltas after it, oldest first."""
        versions = []
        for version in self._folder.history():
            versions.append(version)
            if version.notes["snapshot"]:
                break
            if "all_changes_since" in version.notes:
                versions.append(
                    self._folder.require(version.notes["all_changes_since"])
                )
                break
        return versions[::-1]

    def _bucket(self, dtypes: Mapping[str, str], buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in self.keys)),
            F.lit(buckets),
        ).cast("int")

    def _rows(self, version: Version, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a version, pruning to the buckets of ``keys_df`` if given. The result may include other keys."""
        rows = self._folder.read(version)
        buckets = version.notes.get("buckets", 1)
        if keys_df is not None and buckets > 1:
            matching_buckets = (
                keys_df.select(self._bucket(dict(rows.dtypes), buckets))
                .distinct()
                .collect()
            )
            rows = rows.filter(
                F.col(_BUCKET_COLUMN).isin([bucket for (bucket,) in matching_buckets])
            )
        return rows.drop(_BUCKET_COLUMN)

    def _newest(
        self, versions: Sequence[Version], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's rows from the latest of ``versions`` that contains the key."""
        version_dfs = (self._rows(version, keys_df) for version in versions)
        indexed_dfs = (
            df.withColumn("_layer", F.lit(index))
            for index, df in enumerate(version_dfs)
        )
        rows = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), indexed_dfs
        )
        if keys_df is not None:
            rows = rows.join(keys_df.select(self.keys), self.keys)
        if len(versions) > 1:
            version_rank = F.rank().over(
                Window.partitionBy(self.keys).orderBy(F.desc("_layer"))
            )
            rows = rows.withColumn("_age", version_rank).filter("_age = 1")
        return rows

    def read(self) -> DataFrame:
        """Return the current rows with the snapshot's columns. Only the deltas are sorted, not the snapshot."""
        snapshot, *deltas = self._live_versions() or [self._folder.require_latest()]
        rows = self._rows(snapshot)
        if _is_insert_only(deltas):
            return reduce(
                DataFrame.union,
                (self._rows(delta).select(rows.columns) for delta in deltas),
                rows,
            )
        changed_keys = reduce(
            DataFrame.union, (self._rows(delta).select(self.keys) for delta in deltas)
        )
        unchanged_rows = rows.join(changed_keys, self.keys, "left_anti")
        return unchanged_rows.select(rows.columns).unionByName(
            self._newest(deltas).select(rows.columns)
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, which must be distinct.

        Caching ``keys_df`` lets Spark determine whether it is small enough to broadcast.
        """
        versions = self._live_versions() or [self._folder.require_latest()]
        return self._newest(versions, keys_df).select(self._rows(versions[0]).columns)

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        return self._rows(self._folder.require_latest())

    def superseded(self) -> list[str]:
        """Return the paths of versions that are no longer read and can be cleaned up."""
        versions = list(self._folder.history())
        live_versions = self._live_versions()
        return [version.path for version in versions if version not in live_versions]

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``rows``."""
        self._folder.save(rows, **{**notes, "snapshot": True})

    def _buckets_for(self, *versions: Version) -> int:
        bucket_bytes = int(
            self._folder.spark.conf.get(BUCKET_BYTES_KEY, str(_DEFAULT_BUCKET_BYTES))
        )
        return math.ceil(self._folder.size(*versions) / bucket_bytes)

    def _fold(
        self, rows: DataFrame, source_versions: Sequence[Version], **notes: Any
    ) -> None:
        """Commit ``rows`` as the compaction of ``source_versions``, carrying over the last version's metadata."""
        buckets = self._buckets_for(*source_versions)
        notes = {**source_versions[-1].notes, **notes, "buckets": buckets}
        if buckets > 1:
            rows = rows.withColumn(
                _BUCKET_COLUMN, self._bucket(dict(rows.dtypes), buckets)
            ).repartitionById(buckets, _BUCKET_COLUMN)
            self._folder.commit(
                rows.write.partitionBy(_BUCKET_COLUMN).parquet,
                **{**notes, "schema": rows.schema.jsonValue()}
            )
        else:
            self._folder.save(rows, **notes)

    def _tidy(self, snapshot: Version, *deltas: Version) -> None:
        at_delta_limit = len(deltas) >= self._max_changes
        needs_bucketing = (
            "buckets" not in snapshot.notes and self._buckets_for(snapshot) > 1
        )
        if (
            needs_bucketing
            or at_delta_limit
            and self._folder.size(*deltas)
            >= _COMPACTION_THRESHOLD * self._folder.size(snapshot)
        ):
            self._fold(self.read(), [snapshot, *deltas], snapshot=True)
        elif at_delta_limit:
            rows = self._newest(deltas).select(self._rows(snapshot).columns)
            self._fold(
                rows,
                deltas,
                all_changes_since=snapshot.name,
                only_new_keys=_is_insert_only(deltas),
            )

    def upsert(self, rows: DataFrame, **notes: Any) -> None:
        """Insert or replace rows by key. Keys must not be null. ``notes`` is committed atomically with the rows."""
        versions = self._live_versions()
        if versions:
            self._tidy(*versions)
        self._folder.save(rows, **notes, snapshot=not versions)

    def insert(self, rows: DataFrame, **notes: Any) -> None:
        """Like ``upsert``, for keys known to be new. Reads can then skip the anti join that removes replaced rows.

        Inserts involve no lookup, so bucketing the snapshot is deferred until enough deltas accumulate.
        """
        versions = self._live_versions()
        if len(versions) > self._max_changes:
            self._tidy(*versions)
        self._folder.save(rows, **notes, snapshot=not versions, only_new_keys=True)
