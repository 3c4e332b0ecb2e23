"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from mailtally.errors import StorageError
from mailtally.session import configured
from mailtally.storage.files import Location

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RUN = f"run-{uuid4().hex}"


def scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise StorageError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mailtally-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch directory."""
    return f"{scratch_root(spark)}/{_RUN}/{label}-{uuid4().hex}"


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch data. Call only after its results have been consumed."""
    Location(spark, f"{scratch_root(spark)}/{_RUN}").remove()


def _written(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    # Once the table is written, retries no longer need the upstream shuffle files.
    with configured(rows.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
        rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the scratch directory and truncate their lineage.

    Unlike ``DataFrame.checkpoint``, this gives the planner accurate size statistics. In iterative
    joins, size estimates would otherwise multiply until planning takes longer than execution.
    """
    return _written(rows, scratch_path(rows.sparkSession, "checkpoint"))


class ScratchSpace:
    """Context manager for temporary tables. Any that remain are deleted on a successful exit.

    A failed run leaves its tables for debugging. Later runs never read them.
    """

    def __init__(self) -> None:
        self._tables: dict[DataFrame, Location] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        if exc_type is None:
            self.release(*self._tables)

    def write(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``rows`` like ``checkpointed``. The result is readable until released."""
        location = Location(rows.sparkSession, scratch_path(rows.sparkSession, "stage"))
        table = _written(rows, location.path, *partition_by)
        self._tables[table] = location
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``write``."""
        for table in tables:
            self._tables.pop(table).remove()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Write ``rows`` to a temporary table, yield it, and delete it on success."""
    with ScratchSpace() as scratch:
        yield scratch.write(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
