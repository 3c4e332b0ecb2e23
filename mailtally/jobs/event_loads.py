"""Load raw events into the cleaned event log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.functions.dates import local_day
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.event_quality import split_valid_and_rejected
from mailtally.operators.events import mark_deduplicated
from mailtally.operators.shaping import union_by_name
from mailtally.schemas import DATE, EVENTS, LONG, STRING, extend_struct, build_struct
from mailtally.settings import start_of_day
from mailtally.storage.table import Partitions, Table


def event_log_table(spark: SparkSession, path: str, read_only: bool = False) -> Table:
    """Return the cleaned event log table.

    Its layout enables partition pruning by date and row group skipping by metric.
    """
    leading_fields = build_struct(
        event_id=LONG, event_date=DATE, metric_id=STRING, metric_name=STRING
    )
    other_fields = {
        f.name: f.dataType for f in EVENTS if f.name not in leading_fields.names
    }
    schema = extend_struct(leading_fields, **other_fields)
    sort_columns = ["metric_id", "event_id"]
    return Table(spark, path, schema, "event_date", sort_columns, read_only=read_only)


def rejected_events_table(event_log: Table) -> Table:
    """Return the quarantine table of rejected events and their rejection reasons."""
    return event_log.side_table("quarantine", extend_struct(EVENTS, reason=STRING))


def read_logged_events(event_log: Table, days: Partitions | None = None) -> DataFrame:
    """Read the log (optionally only ``days``) plus its entire quarantine, one row per event."""
    rejected_df = (
        rejected_events_table(event_log)
        .read()
        .withColumn("event_date", local_day("event_time"))
    )
    return mark_deduplicated(
        union_by_name([event_log.read(days), rejected_df.drop("reason")])
    )


def load_event_log(
    event_log: Table,
    events_df: DataFrame,
    catalog: MetricCatalog,
    since: date | None = None,
) -> None:
    """Append events that are not already in the log or its quarantine.

    If ``since`` is given, only events recorded on or after that UTC date are loaded. Quarantined
    events whose metric is now in the catalog are moved to the log.
    """
    quarantine = rejected_events_table(event_log)
    recovered_df, still_rejected_df = split_valid_and_rejected(
        quarantine.read().drop("reason"), catalog
    )
    if not recovered_df.isEmpty():
        event_log.append(event_log.lacking(recovered_df, "event_id"))
        quarantine.replace(still_rejected_df)

    is_recent = (
        F.col("recorded_at") >= start_of_day(since, "UTC") if since else F.lit(True)
    )
    valid_df, rejected_df = split_valid_and_rejected(events_df, catalog)
    rejected_with_date_df = rejected_df.withColumn(
        "event_date", local_day("event_time")
    )
    unlogged_df = event_log.lacking(rejected_with_date_df, "event_id", among=is_recent)
    quarantine.append(quarantine.lacking(unlogged_df, "event_id", among=is_recent))
    event_log.append(event_log.lacking(valid_df, "event_id", among=is_recent))
