"""Compact the small files that incremental loads leave in a table's partitions.

Late-arriving events add a small file to many old partitions each night. Readers must list and open
all of these files, and their statistics are ineffective for data skipping. A partition is rewritten
only after enough loads have appended to it, which amortizes the cost of the rewrite. A large
partition produced by a single write is never compacted, regardless of its file count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtally.storage.files import input_files
from mailtally.storage.table import Table

MAX_WRITES_PER_PARTITION = 8

# Spark includes the same UUID in the name of every file produced by a single write.
_WRITE_ID_PATTERN = r"/part-\d+-([0-9a-f-]{36})[^/]*$"


def get_partition_file_stats(table: Table) -> DataFrame:
    """Count the ``files`` and distinct ``writes`` per partition without opening any data files."""
    partition_key = table.partition_by
    partition_value = F.regexp_extract("uri", f"/{partition_key}=([^/]*)/[^/]*$", 1)
    partition = partition_value.try_cast(table.schema[partition_key].dataType).alias(
        partition_key
    )
    write_count = F.count_distinct(F.regexp_extract("uri", _WRITE_ID_PATTERN, 1)).alias(
        "writes"
    )
    return (
        input_files(table.read())
        .groupBy(partition)
        .agg(F.count("*").alias("files"), write_count)
    )


def compact(table: Table, most_writes: int = MAX_WRITES_PER_PARTITION) -> list:
    """Compact and return the partitions with files from more than ``most_writes`` writes.

    Rows and table metadata (``notes``) are unchanged. Compaction is idempotent and can be
    interrupted without data loss.
    """
    if most_writes < 1:
        raise ValueError(
            f"a partition comes from at least one write, got {most_writes}"
        )
    if fragmented_partitions := table.partitions_of(
        get_partition_file_stats(table).filter(F.col("writes") > most_writes)
    ):
        table.replace(table.read(fragmented_partitions), fragmented_partitions)
    return fragmented_partitions
