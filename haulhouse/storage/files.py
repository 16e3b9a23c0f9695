"""File utilities for any Hadoop-compatible file system configured in Spark."""

import os
from uuid import uuid4

from pyspark.sql import SparkSession

from haulhouse import settings

# File systems whose rename is atomic and fails if the target already exists.
_EXCLUSIVE_RENAME_SCHEMES = (
    "hdfs",
    "viewfs",
    "webhdfs",
    "swebhdfs",
    "abfs",
    "abfss",
    "ofs",
    "o3fs",
)


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(self.location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def absolute(self) -> str:
        """Return the fully qualified URI, for use by other processes."""
        return self._fs.makeQualified(self._path).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._fs.exists(self._child(name))

    def renames_in_one_step(self) -> bool:
        """Return whether directory renames are atomic, which they are not on most object stores."""
        return self._fs.getUri().getScheme() in ("file", *_EXCLUSIVE_RENAME_SCHEMES)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def size_of(self, name: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small new file. The write is not atomic, so the file must have no readers yet."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise FileExistsError if it already exists.

        Raises RuntimeError on file systems where two concurrent writers could both succeed, unless
        the session enables `settings.SINGLE_WRITER`.
        """
        scheme = self._fs.getUri().getScheme()
        is_single_writer = (
            self._spark.conf.get(settings.SINGLE_WRITER, "false") == "true"
        )
        if not is_single_writer and scheme not in ("file", *_EXCLUSIVE_RENAME_SCHEMES):
            raise RuntimeError(
                f"{scheme}: cannot stop two writers from overwriting each other's commits. "
                f"Set {settings.SINGLE_WRITER}=true if your scheduler rules that out."
            )
        temp_path = self._child(f".{name}.{uuid4().hex}")
        self.write_bytes(temp_path.getName(), text.encode())
        try:
            if scheme == "file" and not is_single_writer:
                os.link(
                    self._local_path(temp_path), self._local_path(self._child(name))
                )
            elif self.holds(name) or not self._fs.rename(temp_path, self._child(name)):
                raise FileExistsError(f"{self.location}/{name}")
        finally:
            self._fs.delete(temp_path, False)

    def _local_path(self, path) -> str:
        return self._fs.makeQualified(path).toUri().getPath()


class OwnedFolder(Folder):
    """A uniquely named directory created by this process. No other directory is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self.create()

    def hand_over(self, name: str, target: Folder) -> None:
        """Move a fully written entry into `target`, which must not already contain that name."""
        if target.holds(name) or not self._fs.rename(
            self._child(name), target._child(name)
        ):
            raise OSError(f"{target.location}/{name} is taken or cannot be written")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        self._fs.deleteOnExit(self._path)
