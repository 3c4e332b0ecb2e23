"""Basic file operations for any file system that Spark supports."""

from __future__ import annotations

import os
from copy import copy
from itertools import islice
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from mailtally.errors import StorageError

_URIS_PER_TASK = 4_000
_FIRST_ENTRIES = 100


def input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of ``scan_df``, without transferring them to Python.

    The URIs are parallelized across tasks. Expressions on a local relation would be evaluated
    during planning, row by row on a single thread, and again on every use.
    """
    spark = scan_df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    converters = getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters")
    java_uris = converters.asJava(array_seq.unsafeWrapArray(scan_df._jdf.inputFiles()))
    uris_rdd = spark._jsc.parallelize(
        java_uris, len(java_uris) // _URIS_PER_TASK + 1
    ).rdd()
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris_rdd, string_encoder).toDF(), spark
    ).toDF("uri")


class DirectorySummary(NamedTuple):
    """A directory's recursive counts and size, and its own modification time."""

    files: int
    folders: int
    size: int
    modified: int


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.hadoop_path = self._path_class(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child.hadoop_path = self._path_class(child.path)
        return child

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_folder(self) -> bool:
        return self.file_system.isDirectory(self.hadoop_path)

    def is_mounted(self) -> bool:
        """Return whether this is a local or mounted path, accessible with ordinary file I/O."""
        return self.file_system.getUri().getScheme() == "file"

    def has_folders(self) -> bool:
        """Check for subdirectories. The first entries usually suffice, avoiding a recursive scan."""
        if self.is_mounted() and self.is_folder():
            with os.scandir(self.absolute_path()) as entries:
                return any(entry.is_dir() for entry in entries)
        first_entries = islice(
            self.file_system.listStatus(self.hadoop_path), _FIRST_ENTRIES
        )
        return (
            any(entry.isDirectory() for entry in first_entries)
            or self.contents().folders > 0
        )

    def uri(self) -> str:
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or authority."""
        return (
            self.file_system.makeQualified(self.hadoop_path)
            .toUri()
            .getPath()
            .rstrip("/")
        )

    def contents(self) -> DirectorySummary:
        summary = self.file_system.getContentSummary(self.hadoop_path)
        mtime = self.file_system.getFileStatus(self.hadoop_path).getModificationTime()
        num_subdirs = summary.getDirectoryCount() - 1
        return DirectorySummary(
            summary.getFileCount(), num_subdirs, summary.getLength(), mtime
        )

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, excluding hidden ones that Spark ignores."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        entry_names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, destination: Location) -> None:
        self.file_system.mkdirs(destination.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, destination.hadoop_path):
            raise StorageError(f"{self.path} could not be moved to {destination.path}")

    def remove(self) -> None:
        """Recursively delete this directory, which must have been created by the current job."""
        self.file_system.delete(self.hadoop_path, True)

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file in this directory, failing if it already exists."""
        temp_file = self / f".draft-{uuid4().hex}"
        target_file = self / name
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target_file.exists() or not self.file_system.rename(
            temp_file.hadoop_path, target_file.hadoop_path
        ):
            raise StorageError(f"{target_file.path} was written by another run")
