"""Monitor hourly deliveries and bounces."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from mailtally.functions.dates import local_week, slot_start
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.deliverability import OUTCOME_METRICS, with_bounce_alert
from mailtally.operators.events import (
    has_time,
    id_count,
    is_metric,
    aggregate_id_bitmaps,
    named_events,
    with_id_bit,
)
from mailtally.storage.scratch import staged
from mailtally.storage.table import Table
from mailtally.streaming.runner import run_available_batches

_SCHEMA = (
    "hour_start timestamp, delivered bigint, bounced bigint, spam bigint, dropped bigint, "
    "bounce_rate double, alert boolean, week date"
)
_SEEN_SCHEMA = "week date, hour_start timestamp, metric_name string, id_word bigint, id_bits bigint"


def hourly_table(spark: SparkSession, path: str) -> Table:
    """Return the table of delivery outcomes and alerts per UTC hour, partitioned by week."""
    return Table(spark, path, _SCHEMA, "week")


def track_deliverability(
    table: Table, events: DataFrame, catalog: MetricCatalog
) -> None:
    """Recompute hourly counts for the weeks in each batch, so that late events are included.

    Each hour's event IDs are stored as bitmap words. Setting a bit is idempotent, which handles
    both duplicate events and replayed batches.
    """
    seen_ids = table.side_table("seen", _SEEN_SCHEMA, partition_by="week")
    group_keys = ["week", "hour_start", "metric_name"]
    outcome_events = (
        with_id_bit(
            named_events(events, catalog, OUTCOME_METRICS.values()).filter(has_time())
        )
        .withColumn("week", local_week("event_time"))
        .withColumn("hour_start", slot_start("event_time", timedelta(hours=1)))
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with staged(aggregate_id_bitmaps(batch, group_keys)) as bitmaps:
            weeks = seen_ids.partitions_of(bitmaps)
            seen_ids.replace(
                aggregate_id_bitmaps(
                    seen_ids.read(weeks).unionByName(bitmaps), group_keys
                ),
                weeks,
            )
        count_exprs = (
            id_count(is_metric(metric)).alias(name)
            for name, metric in OUTCOME_METRICS.items()
        )
        hourly_counts = (
            seen_ids.read(weeks).groupBy("week", "hour_start").agg(*count_exprs)
        )
        table.replace(with_bounce_alert(hourly_counts), weeks)

    run_available_batches(
        outcome_events.select(*seen_ids.schema.names), process_batch, table
    )
