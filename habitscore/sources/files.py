"""Directory listings and small text file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at(".").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._make_path(f"{self.path}/{name}")

    def exists(self, name: str = ".") -> bool:
        return self._files.exists(self._at(name))

    def names(self) -> Iterator[str]:
        """Yield the names of entries visible to Spark's readers, or nothing if the folder does not exist."""
        statuses = self._files.listStatus(self._at(".")) if self.exists() else ()
        names = (status.getPath().getName() for status in statuses)
        return (name for name in names if not name.startswith(("_", ".")))

    def has_data(self) -> bool:
        return any(self.names())

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing to a temporary file and renaming it."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._at(name)):
            raise OSError(f"could not publish {self.path}/{name}")
