"""Sessionize each profile's site activity using an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.functions.dates import shift_timestamp, time_slot
from mailtally.functions.numbers import money_total
from mailtally.operators.events import is_metric

SESSION_GAP = timedelta(minutes=30)


def _session_aggregates() -> list[Column]:
    """Return the aggregate expressions that combine partial sessions."""
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
        F.sum("orders").alias("orders"),
        money_total("revenue").alias("revenue"),
        F.min("first_event").alias("first_event"),
    ]


def build_partial_sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate deduplicated events by profile and time slot.

    Events in the same slot are at most ``gap`` apart, so they belong to the same session.
    """
    is_order = is_metric(v.PLACED_ORDER)
    return (
        events.select(
            "profile_id",
            time_slot("event_time", gap).alias("slot"),
            F.col("event_time").alias("session_start"),
            F.col("event_time").alias("session_end"),
            F.lit(1).alias("event_count"),
            is_order.cast("int").alias("orders"),
            F.when(is_order, F.col("value")).alias("revenue"),
            F.struct("event_time", "event_id", "attributed_message").alias(
                "first_event"
            ),
        )
        .groupBy("profile_id", "slot")
        .agg(*_session_aggregates())
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most ``gap`` apart.

    Each profile has at most one new partial session and one existing session per slot, so the
    window sort is bounded by the number of time slots, regardless of event volume.
    """
    window = Window.partitionBy("profile_id").orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_pause", F.col("session_start") > shift_timestamp(prev_end, gap)
        )
        .withColumn("session_no", F.count_if("after_pause").over(window))
        .groupBy("profile_id", "session_no")
        .agg(*_session_aggregates())
        .drop("session_no")
    )
