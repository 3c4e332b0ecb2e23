"""Write a stream to a table without losing or duplicating data if the job is interrupted."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtally.errors import StorageError
from mailtally.storage.files import Location
from mailtally.storage.table import Table


def _checkpoint_location(table: Table) -> Location:
    return table.folder / "_stream" / "checkpoint"


def run_available_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: Table,
    parameters: str = "",
) -> None:
    """Call ``process_batch`` on each micro-batch of the available data, then stop.

    The checkpoint is stored with ``table``, and the next call resumes from it. An interrupted batch
    is replayed with the same batch ID. ``parameters`` must match those recorded on the first run.
    """
    stream_dir = table.folder / "_stream"
    parameters_file = stream_dir / "parameters.txt"
    if not parameters_file.exists():
        stream_dir.publish_text("parameters.txt", parameters)
    elif (stored_parameters := parameters_file.read_text()) != parameters:
        raise StorageError(
            f"{table.folder.path} was built for {stored_parameters}, not for {parameters}"
        )
    (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", _checkpoint_location(table).path)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return whether the batch is yet to be applied to a table that records each ``batch_id``."""
    last_batch_id = table.notes.get("batch_id", -1)
    if batch_id < last_batch_id:
        raise StorageError(f"{table.folder.path} is ahead of its stream's checkpoint")
    return batch_id > last_batch_id


def read_state_keys(table: Table) -> DataFrame | None:
    """Read the state store keys as of the last batch applied to ``table``, if there is one."""
    if (batch_id := table.notes.get("batch_id")) is None:
        return None
    checkpoint = _checkpoint_location(table)
    if not (checkpoint / "commits" / str(batch_id)).exists():
        raise StorageError(f"{checkpoint.path} lacks the commit of batch {batch_id}")
    return table.spark.read.load(
        checkpoint.path, "statestore", batchId=batch_id
    ).select("key.*")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. Partial aggregation merges
    duplicates before the shuffle. A row is new if its only batch timestamp is the current one.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
