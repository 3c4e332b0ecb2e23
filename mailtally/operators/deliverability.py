"""Deliverability metrics: bounces, drops and spam complaints by type, provider, flow and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.functions.addresses import mailbox_domain
from mailtally.functions.dates import local_day
from mailtally.functions.numbers import percentage
from mailtally.operators.aggregates import metric_aggregate
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.events import count_by_metric, named_events
from mailtally.operators.shaping import calendar_buckets, fill_gaps
from mailtally.settings import Period

# Maps the count column of each send outcome to its metric.
OUTCOME_METRICS = {
    "delivered": v.RECEIVED,
    "bounced": v.BOUNCED,
    "spam": v.MARKED_SPAM,
    "dropped": v.DROPPED,
}
_TOTAL_SENDS_SQL = " + ".join(OUTCOME_METRICS)

# Alert when an hour meets the minimum sample size and its bounce rate exceeds 5% (1 in 20).
ALERT_MIN_SENDS = 20
ALERT_ONE_IN = 20


def _outcome_rate(outcome: str) -> Column:
    return percentage(outcome, _TOTAL_SENDS_SQL)


def bounces_by_type(
    events: DataFrame, catalog: MetricCatalog, period: Period
) -> DataFrame:
    """Count bounces and distinct profiles per type and month, with each type's monthly share."""
    bounces = named_events(events, catalog, [v.BOUNCED])
    counts_by_type = metric_aggregate(
        bounces, ["bounce_type"], [v.COUNT, v.UNIQUE], period=period
    )
    monthly_totals = counts_by_type.groupBy("metric_id", "month").agg(
        F.sum("event_count").alias("all_bounces")
    )
    return counts_by_type.join(monthly_totals, ["metric_id", "month"]).select(
        "metric_id",
        "bounce_type",
        "month",
        F.col("event_count").alias("bounces"),
        F.col("unique_count").alias("people"),
        percentage("event_count", "all_bounces").alias("share"),
    )


def by_mailbox_domain(
    events: DataFrame, catalog: MetricCatalog, profiles: DataFrame, period: Period
) -> DataFrame:
    """Return outcome counts and rates per mailbox domain, using ``''`` for unknown domains.

    Events are pre-aggregated per profile so that neither high-volume profiles nor null profile ids
    can skew the join.
    """
    sends = named_events(events, catalog, OUTCOME_METRICS.values(), period)
    domains = profiles.select("profile_id", mailbox_domain("email").alias("domain"))
    return (
        count_by_metric(sends, ["profile_id"], OUTCOME_METRICS)
        .join(domains, "profile_id", "left")
        .fillna({"domain": ""})
        .groupBy("domain")
        .agg(*(F.sum(outcome).alias(outcome) for outcome in OUTCOME_METRICS))
        .withColumns(
            {
                "delivery_rate": _outcome_rate("delivered"),
                "bounce_rate": _outcome_rate("bounced"),
                "spam_rate": _outcome_rate("spam"),
            }
        )
    )


def rolling_by_flow(
    events: DataFrame, catalog: MetricCatalog, period: Period, window_days: int = 7
) -> DataFrame:
    """Return outcome counts and rates over the trailing ``window_days`` for every flow and day."""
    sends = named_events(events, catalog, OUTCOME_METRICS.values(), period)
    daily_counts = count_by_metric(
        sends.withColumn("day", local_day("event_time", period.zone)),
        ["flow", "day"],
        OUTCOME_METRICS,
    )
    rolling_window = (
        Window.partitionBy("flow").orderBy("day").rowsBetween(1 - window_days, 0)
    )
    return (
        fill_gaps(daily_counts, ["flow"], "day", calendar_buckets(period))
        .withColumns(
            {
                outcome: F.sum(outcome).over(rolling_window)
                for outcome in OUTCOME_METRICS
            }
        )
        .withColumns(
            {
                "delivery_rate": _outcome_rate("delivered"),
                "bounce_rate": _outcome_rate("bounced"),
            }
        )
    )


def with_bounce_alert(outcome_counts: DataFrame) -> DataFrame:
    """Add ``bounce_rate`` and ``alert`` columns to the outcome counts."""
    alert = F.expr(
        f"{_TOTAL_SENDS_SQL} >= {ALERT_MIN_SENDS} and bounced * {ALERT_ONE_IN} > {_TOTAL_SENDS_SQL}"
    )
    return outcome_counts.withColumns(
        {"bounce_rate": _outcome_rate("bounced"), "alert": alert}
    )
