"""Lightweight metadata operations on any file system accessible to the Spark session."""

import json
import uuid
from collections.abc import Callable
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

# Write option that adds a ``_SUCCESS`` marker on commit, regardless of the cluster's default.
MARK_SUCCESS_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Folder:
    """A folder on HDFS, an object store or a local disk. No method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _fs(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._fs.exists(self._hadoop_path(self / name))

    def size_of(self, name: str) -> list[int]:
        """Return the file count and total size in bytes of the named file or subfolder."""
        summary = self._fs.getContentSummary(self._hadoop_path(self / name))
        return [summary.getFileCount(), summary.getLength()]

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._hadoop_path(self.path))
        return self

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def marked(self, marker: str = "_SUCCESS") -> list[str]:
        """Return the sorted names of the subfolders that contain the marker file."""
        jvm = self.spark._jvm
        statuses = self._fs.globStatus(self._hadoop_path(self / f"*/{marker}"))
        if not statuses:
            return []
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(
            path.rpartition("/")[2] for path in listing.split(f"/{marker}")[:-1]
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
        temp_path = self._hadoop_path(self / f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._hadoop_path(self / name)):
            raise OSError(f"could not create {self / name}")

    def remember(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return the value cached in a small JSON file, computing and writing it if missing."""
        if not self.has(name):
            self.write_text(name, json.dumps(compute()))
        return json.loads(self.read_text(name))
