"""Paths on any Hadoop-compatible file system, and append-only journals of small JSON records."""

import json
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer created the target path first. No part of the failed write is visible."""


class StorageUsage(NamedTuple):
    """The number and total size of the files under a folder."""

    files: int
    size_bytes: int


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that lack the session's configuration."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toString()

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        fs, path = self._resolve()
        return (
            sorted(entry.getPath().getName() for entry in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def usage(self) -> StorageUsage:
        fs, path = self._resolve()
        summary = fs.getContentSummary(path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create this file, which must not exist yet. Readers never see partial content."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.draft-{uuid4().hex}"
        )
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.publish_as(self)

    def publish_as(self, target: "Location") -> None:
        """Rename this staged file or folder to ``target``, which must not exist, and update this object's path."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        if fs.exists(target_path):
            raise ConcurrentWriteError(
                f"{target} was written by someone else in the meantime"
            )
        if not fs.rename(path, target_path):
            raise OSError(f"could not publish {self} as {target}")
        self.path = target.path

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Location):
    """A uniquely named folder created by this run. These are the only paths the library deletes."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid4().hex}")

    def discard(self) -> None:
        fs, path = self._resolve()
        if not fs.delete(path, True) and fs.exists(path):
            raise OSError(f"could not remove {self}")

    def discard_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self.make_folder()
        fs, path = self._resolve()
        fs.deleteOnExit(path)


class Journal:
    """An append-only log of immutable JSON records in a folder, numbered consecutively from 1."""

    def __init__(self, folder: Location):
        self.folder = folder

    def newest_number(self) -> int:
        """Return the latest record number, or 0 if empty. Exponential search keeps this cheap for long journals."""
        number, step = 0, 1
        while step:
            if self._entry(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def read(self, number: int) -> dict:
        return json.loads(self._entry(number).read_text())

    def write(self, number: int, record: dict) -> None:
        self._entry(number).create_text(json.dumps(record))

    def as_rows(self, schema: str, numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the selected records (all by default) into a DataFrame with the given schema."""
        if numbers is None:
            paths = [self.folder.path] if self.folder.exists() else []
        else:
            paths = [self._entry(number).path for number in numbers]
        return self.folder.spark.read.schema(schema).json(paths)

    def _entry(self, number: int) -> Location:
        return self.folder / f"{number:012d}.json"
