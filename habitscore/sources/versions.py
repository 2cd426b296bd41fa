"""Versioned outputs with atomic commits.

Spark's overwrite mode deletes the old output before the new one exists, so a failure in between loses both. Here
each save goes to a new subfolder, ``v<number>-<tag>``, and is visible only once ``_commits/<number>.json`` references
it. Version numbers are contiguous, so the latest is found in a few existence checks without listing any directory.
Versions are never deleted, and each output supports only one writer at a time.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from habitscore.errors import SavedStateError
from habitscore.sources.files import Folder

_VERSION_NAME_PATTERN = re.compile(r"v(\d{9})-[0-9a-f]{8}")


def _get_commit_path(version_number: int) -> str:
    return f"_commits/{version_number:09d}.json"


@dataclass(frozen=True)
class Version:
    """A committed version and its commit metadata (``notes``)."""

    name: str
    path: str
    notes: dict[str, Any]


class VersionedFolder:
    """Versioned storage for a single table, model or checkpoint."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def _count(self) -> int:
        """Count the committed versions using an exponential search over the commit files."""
        upper_bound = 1
        while self._folder.exists(_get_commit_path(upper_bound)):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda n: not self._folder.exists(_get_commit_path(n))
        )

    def _numbered(self, version_number: int) -> Version:
        commit = json.loads(self._folder.read_text(_get_commit_path(version_number)))
        return Version(commit["name"], f"{self.path}/{commit['name']}", commit["notes"])

    def version(self, name: str) -> Version | None:
        """Return the version with the given name, or None if it was never committed."""
        version_number = int(_VERSION_NAME_PATTERN.fullmatch(name)[1])
        version = (
            self._numbered(version_number)
            if self._folder.exists(_get_commit_path(version_number))
            else None
        )
        return version if version and version.name == name else None

    def history(self) -> Iterator[Version]:
        """Iterate over the committed versions, latest first."""
        return map(self._numbered, range(self._count(), 0, -1))

    def latest(self) -> Version | None:
        return next(self.history(), None)

    def notes(self) -> dict[str, Any]:
        """Return the latest version's commit metadata, or an empty dict if there is no version."""
        version = self.latest()
        return version.notes if version else {}

    def require_latest(self) -> Version:
        version = self.latest()
        if version is None:
            raise SavedStateError(f"nothing has been saved in {self.path}")
        return version

    def require(self, name: str) -> Version:
        version = self.version(name)
        if version is None:
            raise SavedStateError(f"{self.path} has no version {name}")
        return version

    def commit(
        self, write_fn: Callable[[str], None] | None = None, **notes: Any
    ) -> Version:
        """Call ``write_fn``, if given, with a new version's path, then commit that version as the latest."""
        version_number = self._count() + 1
        name = f"v{version_number:09d}-{uuid.uuid4().hex[:8]}"
        commit_json = json.dumps({"name": name, "notes": notes}, indent=1)
        if write_fn:
            write_fn(f"{self.path}/{name}")
        self._folder.publish_text(_get_commit_path(version_number), commit_json)
        return Version(name, f"{self.path}/{name}", json.loads(commit_json)["notes"])

    def save(self, frame: DataFrame, **notes: Any) -> Version:
        """Commit a DataFrame as a new version, stored as a plain Parquet folder."""
        return self.commit(
            frame.write.parquet, **{**notes, "schema": frame.schema.jsonValue()}
        )

    def read(self, *versions: Version) -> DataFrame:
        """Read ``versions`` into one DataFrame, defaulting to the latest version."""
        versions = versions or (self.require_latest(),)
        schema = StructType.fromJson(versions[0].notes["schema"])
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )

    def size(self, *versions: Version) -> int:
        """Return the total size of ``versions`` in bytes."""
        return sum(self._folder.size(version.name) for version in versions)

    def superseded(self) -> list[str]:
        """Return the paths of all versions before the latest, so that callers can clean them up."""
        return [version.path for version in self.history()][1:]

    def resume(self, settings: dict[str, Any]) -> Version | None:
        """Return the latest checkpoint, if any. Raise ``SavedStateError`` if it was saved with other ``settings``."""
        version = self.latest()
        if version is not None:
            saved = version.notes["settings"]
            requested = json.loads(json.dumps(settings))
            changed_keys = sorted(
                key
                for key in saved.keys() | requested.keys()
                if saved.get(key) != requested.get(key)
            )
            if changed_keys:
                raise SavedStateError(
                    f"the progress in {self.path} was made with other settings: {', '.join(changed_keys)}"
                )
        return version


def replace_tables(
    df: DataFrame, path: str, columns_by_table: Mapping[str, Sequence[str]]
) -> list[DataFrame]:
    """Atomically replace several tables in one partitioned write and return them as read back from storage.

    The ``table`` column routes each row to its table, stored as the partition ``table=<name>`` of the new version.
    ``columns_by_table`` maps each table name to its columns.
    """
    folder = VersionedFolder(df.sparkSession, path)
    version = folder.commit(
        df.write.partitionBy("table").parquet, schema=df.schema.jsonValue()
    )
    return [
        folder.read(version).filter(F.col("table") == name).select(*columns)
        for name, columns in columns_by_table.items()
    ]
