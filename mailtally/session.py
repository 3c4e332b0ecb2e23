"""Spark session setup and tuning. The jobs can also run in a user-provided session."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, these timestamps have statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Tasks fall back to sort-based aggregation above this many sketches or sets (default: 128).
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streaming state grows with the reporting period, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the call site of every column is more expensive than building the query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum compressed bytes per task when rows are held in a hash table, where they use many times
# that much memory. Both are a quarter of Spark's defaults.
SMALL_SPLIT_BYTES = 32 << 20
SMALL_PARTITION_BYTES = 16 << 20

_SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    name: str = "mailtally", extra: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Settings in ``extra`` override ``SPARK_CONF``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SPARK_CONF, **(extra or {})})
        .getOrCreate()
    )


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Read a size config value, such as ``64m``, and convert it to bytes."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(name))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            elif value != settings[name]:
                spark.conf.set(name, value)


@contextmanager
def small_tasks(table: DataFrame) -> Iterator[None]:
    """Temporarily cap input split and shuffle partition sizes.

    The shuffle partition count scales with the input files of ``table``. Existing session settings
    take precedence if they specify smaller tasks or more partitions.
    """
    spark = table.sparkSession
    split_bytes = min(SMALL_SPLIT_BYTES, get_conf_bytes(spark, _SPLIT_SIZE_KEY))
    partition_bytes = min(
        SMALL_PARTITION_BYTES, get_conf_bytes(spark, _PARTITION_SIZE_KEY)
    )
    current_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    with configured(
        spark,
        {_SPLIT_SIZE_KEY: str(split_bytes), _PARTITION_SIZE_KEY: str(partition_bytes)},
    ):
        min_partitions = math.ceil(
            table.rdd.getNumPartitions() * split_bytes / SMALL_PARTITION_BYTES
        )
        with configured(
            spark,
            (
                {_INITIAL_PARTITIONS_KEY: str(min_partitions)}
                if min_partitions > current_partitions
                else {}
            ),
        ):
            yield
