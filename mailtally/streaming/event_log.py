"""Append streaming events to the event log exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.functions.dates import local_day
from mailtally.functions.numbers import money_total
from mailtally.jobs.compaction import MAX_WRITES_PER_PARTITION, compact
from mailtally.schemas import DATE, EVENTS, extend_struct
from mailtally.storage.table import Table
from mailtally.streaming.runner import run_available_batches

# Shuffle compression relies on byte sequences repeated across rows. To maximise their length, keep
# the categorical columns adjacent, low-cardinality ones first, and put the timestamps and ID last.
_SHUFFLE_ORDER = (
    "recorded_day",
    "profile_id",
    "metric_id",
    "bounce_type",
    "attributed_flow",
    "attributed_message",
    "flow",
    "message",
    "value",
    "conversion_count",
    "event_time",
    "recorded_at",
    "event_id",
)


def arrival_log_table(spark: SparkSession, path: str, rebalance: bool = True) -> Table:
    """Return the table of raw events, partitioned by the day the platform recorded them."""
    schema = extend_struct(EVENTS, recorded_day=DATE)
    return Table(spark, path, schema, "recorded_day", rebalance=rebalance)


def ingest_events(
    log: Table, events: DataFrame, most_writes: int = MAX_WRITES_PER_PARTITION
) -> None:
    """Append events that are not already in the log.

    Events are deduplicated against the log itself. Duplicates share the original's ``recorded_at``,
    so only that day's IDs need checking, however late they arrive. Replaying a batch is a no-op.
    Afterwards, partitions written by more than ``most_writes`` batches are compacted.
    """
    log_without_rebalance = arrival_log_table(
        log.spark, log.folder.path, rebalance=False
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        log_without_rebalance.append(
            log.lacking(batch.select(*_SHUFFLE_ORDER), "event_id", laid_out=True)
        )

    run_available_batches(
        events.withColumn("recorded_day", local_day("recorded_at")), process_batch, log
    )
    compact(log, most_writes)


def summarize_log(log: DataFrame) -> DataFrame:
    """Return the row count and total value per recorded day and metric."""
    return log.groupBy("recorded_day", "metric_id").agg(
        F.count("*").alias("stored_rows"), money_total("value").alias("sum_value")
    )
