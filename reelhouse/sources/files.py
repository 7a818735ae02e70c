"""Small-file I/O via the Hadoop FileSystem API, supporting any location Spark can write to."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on one of the cluster's file systems."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"Cannot create {self}")

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths that the caller has just created."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like ``remove``, but deferred until the JVM exits."""
        self._fs.deleteOnExit(self._path)

    def last_match(self, pattern: str) -> SharedPath | None:
        """Return the lexicographically last child that matches a glob pattern, or None."""
        statuses = self._fs.globStatus((self / pattern)._path)
        return (
            self / statuses[len(statuses) - 1].getPath().getName() if statuses else None
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this path."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus((self / pattern)._path) or []
        return [
            "/".join(str(status.getPath()).split("/")[-depth:]) for status in statuses
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a text file. Never overwrites an existing file."""
        parent_dir = self._location.rpartition("/")[0] or "."
        temp_path = SharedPath(self._spark, f"{parent_dir}/.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path._path, self._path):
            temp_path.remove()
            raise FileExistsError(str(self))
