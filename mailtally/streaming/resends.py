"""Track unopened deliveries, allowing delivery and open events to arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.functions.dates import local_week, shift_timestamp
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.events import has_person, is_metric, named_events
from mailtally.operators.resends import OPEN_WINDOW, find_unopened_deliveries
from mailtally.settings import Period
from mailtally.storage.scratch import cached
from mailtally.storage.table import Table
from mailtally.streaming.runner import run_available_batches

_OPEN_SCHEMA = "profile_id string, message string, event_time timestamp, week date"


def unopened_table(spark: SparkSession, path: str) -> Table:
    """Return the table of unopened deliveries, partitioned by week."""
    return Table(spark, path, f"event_id bigint, {_OPEN_SCHEMA}", "week")


def track_unopened(
    table: Table, events: DataFrame, catalog: MetricCatalog, period: Period
) -> None:
    """Add new deliveries with no matching open, and remove stored ones that new opens match.

    Opens are stored by week, since a delivery may arrive long after its open. Each batch rewrites
    only the weeks it can affect, and reprocessing a delivery or an open does not change the result.
    """
    opens = table.side_table("opens", _OPEN_SCHEMA, partition_by="week")
    event_time = F.col("event_time")
    is_open = F.col("is_open")
    open_cutoff = shift_timestamp(F.lit(period.ends_at), OPEN_WINDOW)
    relevant_events = (
        named_events(events, catalog, [v.RECEIVED, v.OPENED])
        .withColumns({"is_open": is_metric(v.OPENED), "week": local_week(event_time)})
        .filter(has_person() & (F.col("message") != ""))
        .filter((event_time >= period.starts_at) & (event_time < open_cutoff))
        .filter(is_open | (event_time < period.ends_at))
        .select(*table.schema.names, is_open)
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch):
            opens.append(batch.filter(is_open).select(*opens.schema.names).distinct())
            lookback_week = local_week(
                F.when(is_open, shift_timestamp(event_time, -OPEN_WINDOW)).otherwise(
                    event_time
                )
            )
            weeks = table.partitions_of(
                batch.withColumn("week", F.explode(F.array("week", lookback_week)))
            )
            candidates = table.read(weeks).unionByName(
                batch.filter(~is_open).drop("is_open")
            )
            relevant_opens = opens.read(
                [*weeks, *(week + timedelta(weeks=1) for week in weeks)]
            )
            table.replace(
                find_unopened_deliveries(candidates, relevant_opens).distinct(), weeks
            )

    run_available_batches(relevant_events, process_batch, table, str(period))
