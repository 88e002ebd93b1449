"""List folders, and read and write small JSON files, on any Hadoop-compatible file system."""

import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ListingEntry:
    """A file or folder in a listing."""

    name: str
    is_folder: bool
    modified_at: datetime


class Folder:
    """A folder on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop(self):
        path_class = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        return (
            path_class(f"{self.path}/.").getFileSystem(
                self.spark._jsc.hadoopConfiguration()
            ),
            path_class,
        )

    def _locate(self, name: str = "."):
        file_system, path_class = self._hadoop
        return file_system, path_class(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that don't know Spark's default file system."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toUri().toASCIIString().rstrip("/")

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        file_system, path = self._locate()
        return file_system.getContentSummary(path).getLength()

    def holds(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called ``name``."""
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def entries(self) -> list[ListingEntry]:
        """List the folder's contents, sorted by name."""
        file_system, path = self._locate()
        listing = [
            ListingEntry(
                name=status.getPath().getName(),
                is_folder=status.isDirectory(),
                modified_at=datetime(1970, 1, 1)
                + timedelta(milliseconds=status.getModificationTime()),
            )
            for status in (
                file_system.listStatus(path) if file_system.exists(path) else []
            )
        ]
        return sorted(listing, key=lambda entry: entry.name)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        file_system, path = self._locate(pattern)
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString() for status in file_system.globStatus(path) or []
        )
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, if any."""
        file_system, path = self._locate(pattern)
        statuses = file_system.globStatus(path)
        return statuses[-1].getPath().getName() if statuses else None

    def remove(self) -> None:
        """Recursively delete the file or folder. Only use this on paths the caller wrote itself."""
        file_system, path = self._locate()
        file_system.delete(path, True)

    def read_note(self, name: str) -> Any:
        """Read a small JSON file."""
        file_system, path = self._locate(name)
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, value: Any) -> None:
        """Atomically write a small JSON file, failing if it already exists."""
        file_system, path = self._locate(name)
        _, temp_path = self._locate(f"_draft-{uuid.uuid4().hex}")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name} was written by another job.")
