"""Hadoop FileSystem helpers for directory operations that the DataFrame API doesn't provide."""

import re
from contextlib import closing
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession


def encode_path_segment(name: str) -> str:
    """Percent-encode a string as one path segment, preventing hidden names, globs and traversal.

    The encoding is collision-free and can be reversed with `urllib.parse.unquote`.
    """
    return re.sub(
        r"\A[._]", lambda match: f"%{ord(match.group()):02X}", quote(name, safe=" ")
    )


def escape_glob(path: str) -> str:
    """Escape glob characters in a path so that Spark's readers don't expand them."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self._system.exists(self._location):
            return []
        entries = self._system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def visible_names(self) -> list[str]:
        """Return the entry names, excluding those that Spark's readers treat as hidden."""
        return [name for name in self.names() if not name.startswith((".", "_"))]

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._system.exists(self._entry(name))

    def has_folder(self, name: str) -> bool:
        """Return whether the entry exists and is a directory."""
        return self._system.isDirectory(self._entry(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each top-level file, including hidden files."""
        entries = self._system.listStatus(self._location)
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in entries
            if entry.isFile()
        }

    def write(self, name: str, text: str = "") -> None:
        """Write a small new text file. Creating an empty file is atomic."""
        with closing(self._system.create(self._entry(name), False)) as stream:
            stream.write(text.encode())

    def read(self, name: str) -> str:
        """Read a small text file into memory."""
        with closing(self._system.open(self._entry(name))) as stream:
            return stream.readAllBytes().decode()

    def copy(self, name: str, target: "Folder", new_name: str) -> None:
        """Copy a file to another directory without loading it into memory."""
        with (
            closing(self._system.open(self._entry(name))) as input_stream,
            closing(
                target._system.create(target._entry(new_name), False)
            ) as output_stream,
        ):
            input_stream.transferTo(output_stream)

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named directory that is deleted on application exit if not removed earlier.

    This is the only kind of directory that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/coverbook-{uuid4().hex}")
        self.create()
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
