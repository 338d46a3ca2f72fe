"""Files in the shared work folder, written and read by tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from pawledger.sources.storage import qualified_path, work_dir


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A folder of the work folder with its file-system scheme. Tasks open
    files without Spark, which alone knows the cluster's default file system."""
    return qualified_path(spark, work_dir(spark, *parts))


def store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path on it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def new_file(folder: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """The URI, file system and path of a new file. Every attempt of a task
    gets a file of its own; what counts is only the files that the rows of a
    finished job name."""
    system, path = store(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system, f"{path}/{name}"


class RangeReader:
    """Reads byte ranges, keeping the last file open."""

    def __init__(self) -> None:
        self._uri, self._file = None, None

    def __call__(self, uri: str, offset: int, length: int) -> bytes:
        if uri != self._uri:
            self.close()
            system, path = store(uri)
            self._file, self._uri = system.open_input_file(path), uri
        return self._file.read_at(length, offset)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        self._uri, self._file = None, None
