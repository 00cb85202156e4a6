"""File operations missing from the DataFrame API, for any file system configured in Spark."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._path())

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self._fs.exists(self._path()):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path())
        )

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._fs.exists(self._path(name))

    def is_folder(self) -> bool:
        """Return True for an existing directory and False for a file, glob or missing path."""
        return self._fs.isDirectory(self._path())

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write `text` to a small UTF-8 file, overwriting any existing contents."""
        stream = self._fs.create(self._path(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_name = f"draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target exists. Either name may include subfolders."""
        target = self._path(new_name)
        if self._fs.exists(target):
            raise FileExistsError(target.toString())
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._path(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.uri}")

    def _path(self, name: str = "") -> JavaObject:
        return self._new_path(f"{self.uri}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder under `parent`, deleted by `remove` or when Spark exits.

    These are the only folders that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/ledgerline-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._path())

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._path(), True)
        self._fs.cancelDeleteOnExit(self._path())
