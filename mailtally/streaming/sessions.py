"""Sessionize streaming site activity, allowing late events to extend or merge sessions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.functions.dates import (
    bucket_range,
    local_day,
    local_week,
    shift_timestamp,
)
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.engagement import SITE_METRICS
from mailtally.operators.events import has_person, has_time, named_events
from mailtally.operators.sessions import (
    SESSION_GAP,
    merge_sessions,
    build_partial_sessions,
)
from mailtally.storage.scratch import staged
from mailtally.storage.table import Table
from mailtally.streaming.runner import run_available_batches, is_batch_pending

_SCHEMA = (
    "profile_id string, session_start timestamp, session_end timestamp, event_count bigint, "
    "orders bigint, revenue decimal(28,2), "
    "first_event struct<event_time: timestamp, event_id: bigint, attributed_message: string>, "
    "week date"
)


def session_table(spark: SparkSession, path: str) -> Table:
    """Return the table of sessions, partitioned by the week of ``session_end``."""
    return Table(spark, path, _SCHEMA, "week")


def _weeks_to_rewrite(sessions: Table, new_events: DataFrame) -> set[date]:
    """Return the week partitions of the new events and of stored sessions they could extend."""
    weeks = set(sessions.partitions_of(new_events))
    if not weeks or not sessions.exists():
        return weeks
    first_day = local_day(shift_timestamp("session_start", -SESSION_GAP))
    last_day = local_day(shift_timestamp("session_end", SESSION_GAP))
    active_profile_weeks = new_events.select(
        "profile_id", F.col("week").alias("near")
    ).distinct()
    candidate_sessions = (
        sessions.read()
        .filter(F.col("week") >= min(weeks) - timedelta(weeks=1))
        .select(
            "week",
            "profile_id",
            F.explode(bucket_range(first_day, last_day, "week")).alias("near"),
        )
        .filter(F.col("near").isin(*weeks) & ~F.col("week").isin(*weeks))
        .join(active_profile_weeks, ["profile_id", "near"], "left_semi")
    )
    return weeks.union(sessions.partitions_of(candidate_sessions))


def track_sessions(sessions: Table, events: DataFrame, catalog: MetricCatalog) -> None:
    """Deduplicate each batch and merge its new events into the stored sessions.

    Seen IDs are partitioned by the week of ``recorded_at``, so a batch checks only that week's IDs
    rather than those of every event-time week that its late events fall in.
    """
    seen_ids = sessions.side_table(
        "seen", "event_id bigint, recorded date", partition_by="recorded"
    )
    site_events = (
        named_events(events, catalog, SITE_METRICS)
        .filter(has_person() & has_time())
        .select(
            "event_id",
            "profile_id",
            "event_time",
            "metric_name",
            "attributed_message",
            "value",
            local_week("event_time").alias("week"),
            local_week("recorded_at").alias("recorded"),
        )
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Mark events as seen last, so that retrying an interrupted batch finds the same new events.
        with staged(seen_ids.lacking(batch, "event_id")) as new_events:
            if is_batch_pending(sessions, batch_id):
                weeks = _weeks_to_rewrite(sessions, new_events)
                partial_sessions = (
                    sessions.read(weeks)
                    .drop("week")
                    .unionByName(build_partial_sessions(new_events))
                )
                merged = merge_sessions(partial_sessions).withColumn(
                    "week", local_week("session_end")
                )
                sessions.replace(merged, weeks, batch_id=batch_id)
            seen_ids.append(new_events)

    run_available_batches(site_events, process_batch, sessions)
