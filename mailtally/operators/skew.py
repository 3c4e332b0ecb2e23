"""Joins and window operations that stay parallel when keys are skewed."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from mailtally.operators.shaping import union_by_name
from mailtally.storage.scratch import ScratchSpace, checkpointed

log = logging.getLogger(__name__)

MAX_PUSHDOWN_KEYS = 1_000
# Number of hash buckets per shuffle task used to detect hot keys.
BUCKETS_PER_TASK = 16
# Buckets up to this size fit easily in one task and are not worth salting.
MIN_ROWS_PER_SALT = 20_000
# Spark sizes tasks by compressed bytes, but narrow rows use many times that memory in a hash table.
ROWS_PER_TASK = 500_000


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, few: int = MAX_PUSHDOWN_KEYS
) -> DataFrame:
    """Semi join on ``key``, or push down an IN filter if ``keys_df`` has at most ``few`` rows."""
    collected_keys = keys_df.select(key).orderBy(key).take(few + 1)
    if len(collected_keys) > few:
        return df.join(keys_df, key, "left_semi")
    return df.filter(F.col(key).isin([value for (value,) in collected_keys]))


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether the estimated size of ``lookup`` is within the auto-broadcast threshold."""
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _get_hot_bucket_salt_counts(
    buckets: DataFrame, num_partitions: int
) -> dict[int, int]:
    """Return the salt count for each hot bucket; at most ``2 * num_partitions`` can be hot."""
    observation = Observation()
    largest = (
        buckets.groupBy("key_bucket")
        .agg(F.sum("key_rows").alias("count"))
        .observe(observation, F.sum("count").alias("rows"))
        .filter(F.col("count") > MIN_ROWS_PER_SALT)
        .orderBy(F.desc("count"))
        .take(2 * num_partitions)
    )
    if not largest:
        return {}
    target_size = max(observation.get["rows"] / (2 * num_partitions), MIN_ROWS_PER_SALT)
    return {
        bucket: math.ceil(size / target_size)
        for bucket, size in largest
        if size > target_size
    }


def salt_join_inputs(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    census: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of ``df`` in both join inputs, and return the inputs and join keys.

    A scan of the key columns counts rows per hash bucket. A bucket larger than half the average
    partition is salted into chunks of that size, and its ``lookup`` rows are replicated for each
    salt. If no bucket is hot, the inputs are returned unchanged.

    If given, ``census`` is scanned instead of ``df``. It should be cheaper to compute and have the
    same hot keys. Its optional ``key_rows`` column holds the number of rows each row represents.
    """
    spark = df.sparkSession
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )
    num_partitions = int(
        aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.pmod(F.xxhash64(*keys), BUCKETS_PER_TASK * num_partitions).alias(
        "key_bucket"
    )
    if census is None or "key_rows" not in census.columns:
        census = (df if census is None else census).withColumn("key_rows", F.lit(1))
    salt_counts = _get_hot_bucket_salt_counts(
        census.select(bucket, "key_rows"), num_partitions
    )
    if not salt_counts:
        return df, lookup, list(keys)

    log.info(
        "salting %d hot buckets of %s into %d pieces",
        len(salt_counts),
        keys,
        sum(salt_counts.values()),
    )
    salts_df = spark.createDataFrame(
        pa.table({"key_bucket": list(salt_counts), "salts": list(salt_counts.values())})
    )
    num_salts = F.coalesce("salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        bucketed = side.select("*", bucket).join(
            F.broadcast(salts_df), "key_bucket", "left"
        )
        return bucketed.select(*side.columns, salt.alias("salt"))

    # Hashing the partition id spreads even identical rows and is stable across task retries.
    hashable_cols = (name for name, dtype in df.dtypes if "map<" not in dtype)
    row_hash = F.xxhash64(F.spark_partition_id(), *hashable_cols)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        add_salt(df, F.pmod(row_hash, num_salts)),
        add_salt(lookup, all_salts),
        [*keys, "salt"],
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join using ``salt_join_inputs``; the result is the same as an unsalted join."""
    df, lookup, join_keys = salt_join_inputs(df, lookup, keys, census)
    return df.join(lookup, join_keys, how).drop("salt")


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses the cores, with at most ``ROWS_PER_TASK`` rows per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_SALT
    )
    return max(1, parallelism, math.ceil(row_count / ROWS_PER_TASK))


def repartition_with_salt(
    df: DataFrame, key: str, id_col: str, row_count: int
) -> DataFrame:
    """Repartition about ``row_count`` rows by ``key`` and a new ``salt`` to bound partition size.

    Grouping by both columns then needs no further shuffle. Only hot keys are split, and the salt
    is derived from ``id_col``, so duplicates stay in the same partition.
    """
    spark = df.sparkSession
    num_partitions = estimate_num_partitions(spark, row_count)
    bucket = F.pmod(F.xxhash64(key), BUCKETS_PER_TASK * num_partitions).alias(
        "key_bucket"
    )
    buckets = df.select(bucket, F.lit(1).alias("key_rows"))
    source_df, num_salts = df, F.lit(1)
    if row_count > ROWS_PER_TASK and (
        salt_counts := _get_hot_bucket_salt_counts(buckets, num_partitions)
    ):
        salts_table = pa.table(
            {"key_bucket": list(salt_counts), "salts": list(salt_counts.values())}
        )
        salts_df = F.broadcast(spark.createDataFrame(salts_table))
        source_df = df.select("*", bucket).join(salts_df, "key_bucket", "left")
        num_salts = F.coalesce("salts", num_salts)
    salted = source_df.select(
        *df.columns, F.pmod(F.xxhash64(id_col), num_salts).alias("salt")
    )
    return salted.repartition(num_partitions, key, "salt")


def with_previous_non_null(
    events: DataFrame,
    key: str,
    tiebreakers: Sequence[str],
    value: Column,
    name: str,
    slices: int | None = None,
    time: str = "event_time",
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` among the key's preceding events.

    Events are ordered by ``time`` and then ``tiebreakers``, which must make the order unique. To
    avoid sorting a hot key's full history in one task, events are range-partitioned into ``slices``
    evenly sized partitions (chosen by Spark by default), and one row per key and partition is
    carried forward.
    """
    order_cols = [time, *tiebreakers]
    range_args = [key, *order_cols] if slices is None else [slices, key, *order_cols]
    # Range boundaries are nondeterministic across evaluations, so checkpoint first.
    partitioned = checkpointed(
        events.repartitionByRange(*range_args).withColumn(
            "slice", F.spark_partition_id()
        )
    ).withColumn("offered", value)
    sort_key = F.when(F.col("offered").isNotNull(), F.struct(*order_cols))
    last_values = partitioned.groupBy(key, "slice").agg(
        F.max_by("offered", sort_key).alias("offered")
    )

    def get_previous(*partition_cols: str, order_by: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last("offered", ignorenulls=True).over(preceding_rows)

    # Seed each partition with its carried-forward value as a row with a null time, which sorts first.
    seed_rows = last_values.select(
        key, "slice", get_previous(key, order_by=["slice"]).alias("offered")
    )
    return (
        union_by_name([partitioned, seed_rows.filter(F.col("offered").isNotNull())])
        .withColumn(name, get_previous(key, "slice", order_by=order_cols))
        .filter(F.col(time).isNotNull())
        .drop("slice", "offered")
    )


def with_exclusive_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    weight: Column,
    name: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add column ``name`` with the sum of ``weight`` over the key's preceding rows.

    ``order_cols`` must uniquely order each key's rows. Rows are range-partitioned into evenly sized
    slices, so a window covers either one slice or one row per slice, even if ``keys`` is empty.
    """

    def sum_preceding(
        value: Column | str, partition_cols: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return F.zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    partitioned = df.repartitionByRange(*keys, *order_cols)
    slice_keys = [*keys, "slice"]
    materialized = scratch.write(
        partitioned.withColumn("slice", F.spark_partition_id())
    )
    totals = materialized.groupBy(*slice_keys).agg(F.sum(weight).alias(name))
    offsets = totals.withColumn(name, sum_preceding(name, keys, ["slice"]))
    result = materialized.join(offsets, slice_keys).withColumn(
        name, F.col(name) + sum_preceding(weight, slice_keys, order_cols)
    )
    return result.drop("slice")
