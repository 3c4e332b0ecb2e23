"""List and read many small files in parallel, on a file system mounted on every executor.

Spark's built-in readers list and plan all files on one thread, so adding executors does not help.
Here, paths and contents are DataFrame rows from the start. The task functions are self-contained,
so this package does not need to be installed on the executors.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import islice
from stat import S_ISDIR

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from mailtally.schemas import extend_struct
from mailtally.storage.files import DirectorySummary

_ENTRY_SCHEMA = (
    "top bigint, path string, is_folder boolean, size bigint, modified bigint"
)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 << 20
_BYTES_PER_TASK = 64 << 20
# Estimated cost of opening a file, as the number of bytes that could be processed in that time.
_FILE_OPEN_COST_BYTES = 4 << 10
_LISTING_TASKS_PER_CORE = 2


def entries(spark: SparkSession, root: str, top_paths: Sequence[str]) -> DataFrame:
    """List ``top_paths`` and all their descendants, each with a ``path`` relative to ``root``.

    ``top`` is the index into ``top_paths``; ``modified`` is in milliseconds. Follows symlinks.
    """

    def walk(top_index: int) -> Iterator[tuple]:
        stack = [top_paths[top_index]]
        while stack:
            path = stack.pop()
            try:
                file_stat = os.stat(f"{root}/{path}")
                if is_folder := S_ISDIR(file_stat.st_mode):
                    stack += (f"{path}/{name}" for name in os.listdir(f"{root}/{path}"))
            except FileNotFoundError:
                # A broken symlink, or a temporary file that its writer renamed after the listing.
                continue
            decoded_path = (
                path if path.isascii() else os.fsencode(path).decode(errors="replace")
            )
            yield top_index, decoded_path, is_folder, file_stat.st_size, file_stat.st_mtime_ns // 1_000_000

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for top_index in batch["id"].to_pylist()
            for row in walk(top_index)
        )
        while chunk := list(islice(rows, _ENTRIES_PER_BATCH)):
            columns = [pa.array(column) for column in zip(*chunk)]
            yield pa.record_batch(
                columns, ["top", "path", "is_folder", "size", "modified"]
            )

    num_tasks = min(
        len(top_paths), _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return spark.range(len(top_paths), numPartitions=max(num_tasks, 1)).mapInArrow(
        list_entries, _ENTRY_SCHEMA
    )


def summarize_directories(
    spark: SparkSession, root: str, top_paths: Sequence[str]
) -> dict[str, DirectorySummary]:
    """Compute the equivalent of ``Location.contents`` for each of ``top_paths``."""
    is_file = ~F.col("is_folder")
    is_top_level = F.col("path").isin(*top_paths)
    aggregations = (
        F.count_if(is_file),
        F.count_if("is_folder") - 1,
        F.sum(F.when(is_file, F.col("size")).otherwise(0)),
        F.max(F.when(is_top_level, F.col("modified"))),
    )
    summary_df = entries(spark, root, top_paths).groupBy("top").agg(*aggregations)
    return {
        top_paths[top_index]: DirectorySummary(*stats)
        for top_index, *stats in summary_df.collect()
    }


def estimate_read_tasks(files_df: DataFrame) -> int:
    """Estimate the number of tasks needed to read files listed by ``entries``."""
    cost_bytes = (
        files_df.agg(F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    parallelism = min(
        files_df.sparkSession.sparkContext.defaultParallelism,
        cost_bytes // _BYTES_PER_BATCH,
    )
    return max(parallelism, cost_bytes // _BYTES_PER_TASK + 1)


def with_content(files_df: DataFrame, root: str) -> DataFrame:
    """Add a binary ``content`` column by reading each row's ``path`` relative to ``root``."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                with open(f"{root}/{path}", "rb", buffering=0) as file:
                    buffer.append(file.read())
                buffered_bytes += len(buffer[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    content = pa.array(buffer, pa.binary())
                    yield batch[end - len(buffer) : end].append_column(
                        "content", content
                    )
                    buffer, buffered_bytes = [], 0

    return files_df.mapInArrow(
        read_files, extend_struct(files_df.schema, content=BinaryType())
    )
