"""Small-file I/O on any file system Spark is configured for (HDFS, object store, local disk)."""

import json
import uuid
from os import PathLike
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed via the Hadoop FileSystem API with Spark's settings and credentials."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def qualified_path(self) -> str:
        """Return the absolute path including its scheme, as required for catalog locations."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def is_at(self, uri: str) -> bool:
        """Return whether the catalog location ``uri`` points to this directory."""
        return urlsplit(unquote(uri)) == urlsplit(self.qualified_path())

    def has(self, name: str) -> bool:
        fs, path = (self / name)._open()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_record(self, name: str) -> Any:
        """Read the JSON record in the file ``name``."""
        fs, path = (self / name)._open()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_record(self, name: str, record: Any) -> None:
        """Atomically write a JSON record to a new file."""
        self.add_file(name, json.dumps(record, indent=1).encode())

    def last_record(self) -> Any:
        """Return the latest record written by ``add_last_record``, or None if there is none."""
        names = self.names()
        return self.read_record(names[-1]) if names else None

    def add_last_record(self, record: Any) -> None:
        """Append a sequentially numbered record. The directory must contain only such records."""
        self.add_record(f"{len(self.names()):010d}.json", record)

    def add_file(self, name: str, content: bytes) -> None:
        """Atomically write a small file, which must not already exist."""
        fs, path = (self / name)._open()
        _, temp_path = (self / f"_draft-{uuid.uuid4().hex}")._open()
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            fs.delete(temp_path, False)
            raise FileExistsError(
                f"{self.path}/{name} was written by another job in the meantime"
            )

    def create_until_exit(self) -> None:
        """Create this directory, which must not exist, and delete it on application exit."""
        fs, path = self._open()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories created by the current run."""
        fs, path = self._open()
        if fs.exists(path) and not fs.delete(path, True):
            raise OSError(f"Could not remove {self.path}")
        fs.cancelDeleteOnExit(path)

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
