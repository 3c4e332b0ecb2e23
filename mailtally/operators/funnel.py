"""Ordered funnel analysis per message recipient: delivery, open, click and purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.functions.dates import (
    local_day,
    local_hour,
    micros_between,
    micros_to_seconds,
)
from mailtally.functions.numbers import percentage
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.engagement import resolve_message
from mailtally.operators.events import has_person, is_metric, named_events
from mailtally.operators.skew import salt_join_inputs
from mailtally.settings import Period

_RECIPIENT_KEY = ["profile_id", "message"]


def _step_time(step: str, condition: Column | bool = True) -> Column:
    return F.when(is_metric(step) & condition, F.col("event_time"))


def recipient_progress(
    events: DataFrame, catalog: MetricCatalog, period: Period, opens_only: bool = False
) -> DataFrame:
    """Return ``received_at``, ``opened_at``, ``clicked`` and ``ordered`` per recipient and message.

    A step counts only if it occurs at or after the previous step. A single join covers all four
    steps without collecting events per profile: given the first delivery and the last order, a
    recipient completes the funnel if and only if the last click before that order follows the
    first open after the delivery.
    """

    def select_step_events(early_step: str, late_step: str) -> DataFrame:
        return (
            named_events(
                events,
                catalog,
                [early_step] if opens_only else [early_step, late_step],
                period,
            )
            .select(
                "profile_id",
                resolve_message().alias("message"),
                "metric_name",
                "event_time",
            )
            .filter(has_person() & (F.col("message") != ""))
        )

    event_time, received_at, opened_at = map(
        F.col, ("event_time", "received_at", "opened_at")
    )
    bounds = (
        select_step_events(v.RECEIVED, v.PLACED_ORDER)
        .groupBy(*_RECIPIENT_KEY)
        .agg(
            F.min(_step_time(v.RECEIVED)).alias("received_at"),
            F.max(_step_time(v.PLACED_ORDER)).alias("last_order"),
        )
        .filter(received_at.isNotNull())
    )
    # Salting replicates the bounds of hot keys; the groupBy below collapses those duplicates.
    engagements, bounds, join_keys = salt_join_inputs(
        select_step_events(v.OPENED, v.CLICKED), bounds, _RECIPIENT_KEY
    )
    return (
        engagements.join(bounds, join_keys, "right")
        .groupBy(*_RECIPIENT_KEY, received_at)
        .agg(
            F.min(_step_time(v.OPENED, event_time >= received_at)).alias("opened_at"),
            F.max(_step_time(v.CLICKED)).alias("last_click"),
            F.max(_step_time(v.CLICKED, event_time <= F.col("last_order"))).alias(
                "click_before_order"
            ),
        )
        .select(
            *_RECIPIENT_KEY,
            received_at,
            opened_at,
            (F.col("last_click") >= opened_at).eqNullSafe(True).alias("clicked"),
            (F.col("click_before_order") >= opened_at)
            .eqNullSafe(True)
            .alias("ordered"),
        )
    )


def _step_counts() -> list[Column]:
    return [
        F.count("*").alias("received"),
        F.count("opened_at").alias("opened"),
        F.count_if("clicked").alias("clicked"),
        F.count_if("ordered").alias("ordered"),
    ]


def message_funnel(
    events: DataFrame, catalog: MetricCatalog, period: Period
) -> DataFrame:
    """Count the recipients who reach each of the four funnel steps, per message."""
    return (
        recipient_progress(events, catalog, period)
        .groupBy("message")
        .agg(*_step_counts())
    )


def send_time_funnel(
    events: DataFrame, catalog: MetricCatalog, period: Period, time_zone: str
) -> DataFrame:
    """Compute the funnel by delivery ``weekday`` (1 is Monday) and ``hour`` in ``time_zone``."""
    weekday = (F.weekday(local_day("received_at", time_zone)) + 1).alias("weekday")
    return (
        recipient_progress(events, catalog, period)
        .groupBy(weekday, local_hour("received_at", time_zone).alias("hour"))
        .agg(*_step_counts())
        .withColumn("open_rate", percentage("opened", "received"))
    )


def open_delays(events: DataFrame, catalog: MetricCatalog, period: Period) -> DataFrame:
    """Return the whole ``seconds`` from first delivery to first open, per recipient and message."""
    delay = micros_to_seconds(micros_between("received_at", "opened_at"))
    return (
        recipient_progress(events, catalog, period, opens_only=True)
        .filter(F.col("opened_at").isNotNull())
        .select(*_RECIPIENT_KEY, delay.alias("seconds"))
    )
