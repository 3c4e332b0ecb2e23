"""Co-locate duplicates and cluster rows for a partitioned write in a single shuffle.

Shuffling by key alone spreads every table partition across all tasks, so writing needs a second
shuffle. Duplicates always share a partition, so partitions are instead mapped to consecutive ranges
that are split into evenly sized tasks. Within a partition, rows are placed by key hash.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.session import get_conf_bytes

# Approximate in-memory size of one field value.
FIELD_BYTES = 16
# Minimum size that justifies a separate task and output file.
MIN_TASK_BYTES = 8 << 20
# Number of hash buckets used to detect skew; a hot key shows up as an oversized bucket.
KEY_BUCKETS = 256


def _target_task_size(spark: SparkSession, sizes: Counter) -> int:
    """Return the advisory task size, reduced if a multi-partition load would leave cores idle."""
    advisory_bytes = get_conf_bytes(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    parallelism = min(spark.sparkContext.defaultParallelism, len(sizes))
    return max(
        MIN_TASK_BYTES, min(advisory_bytes, math.ceil(sizes.total() / parallelism))
    )


def _dealt(
    df: DataFrame, partition_col: str, key: str, sizes: Counter, task_size: int
) -> DataFrame:
    """Repartition ``df`` by a new ``task`` column derived from partition ``sizes`` and key hash."""
    values, lengths = zip(*sorted(sizes.items()))
    spans = pa.table(
        {partition_col: values, "span": lengths, "span_end": list(accumulate(lengths))}
    )
    offset = F.col("span_end") - 1 - F.pmod(F.xxhash64(key), "span")
    return (
        df.join(F.broadcast(df.sparkSession.createDataFrame(spans)), partition_col)
        .select(*df.columns, F.floor(offset / task_size).cast("int").alias("task"))
        .repartitionById(math.ceil(sizes.total() / task_size), "task")
    )


def aligned(
    df: DataFrame, existing_df: DataFrame, partition_col: str, key: str
) -> tuple[DataFrame, DataFrame, list[str]] | None:
    """Co-partition the new rows and the existing keys, and return both with their join keys.

    Grouping and joining on these keys needs no further shuffle and keeps rows in partition order.
    Takes one pass to count the rows first. Returns None when a plain shuffle by key is better:
    if a key or partition value is null, or the new rows are smaller than the existing keys.
    """
    bucket = F.pmod(F.xxhash64(key), KEY_BUCKETS)
    stats = (
        df.withColumn("bucket", bucket)
        .groupingSets([[partition_col], ["bucket"]], partition_col, "bucket")
        .agg(F.count("*").alias("size"), F.count(key).alias("keyed"))
        .collect()
    )
    row_bytes = FIELD_BYTES * len(df.columns)
    new_sizes = Counter(
        {
            row[partition_col]: row.size * row_bytes
            for row in stats
            if row.bucket is None
        }
    )
    if not new_sizes or None in new_sizes or any(row.keyed < row.size for row in stats):
        return None
    join_keys = [partition_col, "task", key]
    existing_counts = existing_df.groupBy(partition_col).count().collect()
    existing_sizes = Counter(
        {
            value: count * FIELD_BYTES * len(join_keys)
            for value, count in existing_counts
        }
    )
    if existing_sizes.total() > new_sizes.total():
        return None

    # All duplicates of a row go to the same task, so deduplicate hot keys first to avoid skew.
    task_size = _target_task_size(df.sparkSession, new_sizes + existing_sizes)
    skew_threshold = (new_sizes.total() / KEY_BUCKETS + task_size / 2) / row_bytes
    if hot_buckets := [
        row.bucket
        for row in stats
        if row.bucket is not None and row.size > skew_threshold
    ]:
        deduplicated_df = df.filter(bucket.isin(hot_buckets)).dropDuplicates([key])
        df = df.filter(~bucket.isin(hot_buckets)).unionByName(deduplicated_df)
    join_sides = df, existing_df.select(partition_col, key)
    return (
        *(
            _dealt(side, partition_col, key, new_sizes + existing_sizes, task_size)
            for side in join_sides
        ),
        join_keys,
    )
