"""Detect daily KPI anomalies per flow, and the message and mailbox domain that contribute most.

The baseline is the weekday median for a volume, and the flow's median rate for a rate. Deviations
are measured on a variance-stabilising square-root scale, where random noise in any count is about
1, and then scaled by the flow's median absolute deviation (MAD). Low-volume flows therefore do not
alert on a single event, noisy flows need a larger deviation, and outliers do not bias the baseline.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.functions.addresses import mailbox_domain
from mailtally.functions.dates import local_day
from mailtally.functions.numbers import percentage, ratio, total
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.deliverability import OUTCOME_METRICS
from mailtally.operators.engagement import EMAIL_METRICS, order_value, resolve_message
from mailtally.operators.events import (
    has_person,
    is_metric,
    named_events,
    deduplicate_events,
    select_events,
)
from mailtally.operators.shaping import calendar_buckets, fill_gaps, union_by_name
from mailtally.operators.skew import salted_join
from mailtally.settings import Period
from mailtally.storage.scratch import checkpointed

_PER_EVENT_MEASURES = ("sends", "delivered", "bounced", "spam", "orders", "revenue")
_PER_RECIPIENT_MEASURES = ("mailed", "opened", "clicked")
MEASURES = (*_PER_EVENT_MEASURES, *_PER_RECIPIENT_MEASURES)


class Kpi(NamedTuple):
    """A monitored measure (``amount``) and, for a rate, its denominator (``base``)."""

    amount: str
    base: str | None = None


KPIS = {
    "deliveries": Kpi("delivered"),
    "bounce_rate": Kpi("bounced", "sends"),
    "spam_rate": Kpi("spam", "sends"),
    "open_rate": Kpi("opened", "mailed"),
    "click_rate": Kpi("clicked", "mailed"),
    "revenue": Kpi("revenue"),
}

THRESHOLD = 4.0
RESPONSE_DAYS = 3
# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_SCALE = 0.6745


def _get_sends_and_orders(
    events: DataFrame, catalog: MetricCatalog, period: Period
) -> DataFrame:
    """Return one row per sent email and per order, with its contribution to the daily measures."""
    metrics_by_measure = {
        "sends": OUTCOME_METRICS.values(),
        "delivered": [v.RECEIVED],
        "bounced": [v.BOUNCED],
        "spam": [v.MARKED_SPAM],
        "orders": [v.PLACED_ORDER],
    }
    return deduplicate_events(
        named_events(
            events, catalog, [*OUTCOME_METRICS.values(), v.PLACED_ORDER], period
        ),
        "profile_id",
        "flow",
        resolve_message().alias("message"),
        local_day("event_time", period.zone).alias("day"),
        *(
            is_metric(*metrics).cast("int").alias(name)
            for name, metrics in metrics_by_measure.items()
        ),
        order_value().alias("revenue"),
    )


def _get_recipient_responses(
    events: DataFrame, catalog: MetricCatalog, period: Period
) -> DataFrame:
    """Flag opens and clicks within the response window, per recipient, message and delivery day.

    Responses are attributed to the message's latest delivery, because counting them by event date
    would flag the day after every large campaign. They are read past the end of the period so that
    its last days get a full window. Those days are undercounted if the log does not cover it yet.
    """
    day = F.col("day")
    extended_period = replace(period, end=period.end + timedelta(days=RESPONSE_DAYS))
    next_delivery_day = F.array_min(
        F.filter("deliveries", lambda delivery_day: delivery_day > day)
    )

    def collect_event_days(metric: str) -> Column:
        return F.collect_set(
            F.when(is_metric(metric), local_day("event_time", period.zone))
        )

    def has_response(days_column: str) -> Column:
        return F.exists(
            days_column, lambda event_day: event_day.between(day, F.col("until"))
        ).cast("int")

    return (
        named_events(events, catalog, EMAIL_METRICS, extended_period)
        .filter(has_person())
        .groupBy("profile_id", "flow", "message")
        .agg(
            collect_event_days(v.RECEIVED).alias("deliveries"),
            collect_event_days(v.OPENED).alias("opens"),
            collect_event_days(v.CLICKED).alias("clicks"),
        )
        .withColumn("day", F.explode("deliveries"))
        .filter(day <= period.last_day)
        .withColumn("until", F.least(day + RESPONSE_DAYS, next_delivery_day - 1))
        .withColumns(
            {
                "mailed": F.lit(1),
                "opened": has_response("opens"),
                "clicked": has_response("clicks"),
            }
        )
    )


def _aggregate_by_message_and_domain(
    events: DataFrame, catalog: MetricCatalog, profiles: DataFrame, period: Period
) -> DataFrame:
    """Sum the measures per flow, day, dimension (``by``: message or domain) and value (``part``)."""
    rows = union_by_name(
        extract(events, catalog, period)
        for extract in (_get_sends_and_orders, _get_recipient_responses)
    )
    measures = rows.select("profile_id", "flow", "day", "message", *MEASURES)
    domains = profiles.select("profile_id", mailbox_domain("email").alias("domain"))
    return (
        salted_join(
            measures,
            domains,
            ["profile_id"],
            "left",
            census=select_events(events, period),
        )
        .fillna({"domain": ""})
        .unpivot(["flow", "day", *MEASURES], ["message", "domain"], "by", "part")
        .groupBy("flow", "day", "by", "part")
        .agg(*(total(name).cast("double").alias(name) for name in MEASURES))
    )


def _kpi_term_sql(term: str, struct_column: str) -> str:
    """Build SQL that selects the ``amount`` or ``base`` of the row's ``kpi`` from a measures struct."""
    measure_by_kpi = {
        kpi: getattr(spec, term) for kpi, spec in KPIS.items() if getattr(spec, term)
    }
    cases = (
        f"when '{kpi}' then coalesce({struct_column}.{name}, 0d)"
        for kpi, name in measure_by_kpi.items()
    )
    return f"case kpi {' '.join(cases)} end"


def _score_daily_kpis(breakdown: DataFrame, period: Period) -> DataFrame:
    """Compute the baseline (``normal``) and anomaly ``score`` per flow, KPI and day.

    Window partitions hold only one row per day.
    """
    daily = (
        breakdown.filter(F.col("by") == "message")
        .groupBy("flow", "day")
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
    )
    amount, base = F.col("amount"), F.col("base")
    kpi_window = Window.partitionBy("flow", "kpi")
    weekday_window = Window.partitionBy("flow", "kpi", F.weekday("day"))
    median_rate = F.percentile(ratio("amount", "base"), 0.5, base.cast("long")).over(
        kpi_window
    )
    # Revenue is scored in units of average order value, which makes it comparable to a count.
    avg_order_value = F.try_divide(
        F.sum(F.abs(amount)).over(kpi_window), F.sum("orders").over(kpi_window)
    )

    def stabilize_variance(column: str) -> Column:
        count = ratio(column, "unit")
        return 2 * F.signum(count) * (F.sqrt(F.abs(count) + 1) - 1)

    robust_stddev = F.median(F.abs("distance")).over(kpi_window) / _MAD_SCALE
    return (
        fill_gaps(daily, ["flow"], "day", calendar_buckets(period))
        .withColumns(
            {"figures": F.struct(*MEASURES), "kpi": F.explode(F.lit(list(KPIS)))}
        )
        .withColumns(
            {
                term: F.expr(_kpi_term_sql(term, "figures"))
                for term in ("amount", "base")
            }
        )
        .filter(base.isNull() | (base > 0))
        .withColumns(
            {
                "normal": F.coalesce(
                    median_rate * base, F.median(amount).over(weekday_window)
                ),
                "unit": F.when(F.col("kpi") == "revenue", avg_order_value).otherwise(
                    1.0
                ),
            }
        )
        .withColumn(
            "distance", stabilize_variance("amount") - stabilize_variance("normal")
        )
        .withColumn("score", F.col("distance") / F.greatest(robust_stddev, F.lit(1.0)))
        .withColumn("other_days", F.sum(amount).over(kpi_window) - amount)
        .select("flow", "day", "kpi", "amount", "base", "normal", "score", "other_days")
    )


def _with_top_contributors(anomalies: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Add the message and the domain that deviate most in the direction of each anomaly.

    The baseline is allocated to each ``part`` by its share of the day's denominator for a rate, or
    of the other days' total for a volume. This also identifies a message that stopped sending and
    has no row for that day.
    """
    contributors = breakdown.groupBy("flow", "by", "part").agg(
        F.map_from_entries(F.collect_list(F.struct("day", F.struct(*MEASURES)))).alias(
            "days"
        ),
        F.struct(*(F.sum(name).alias(name) for name in MEASURES)).alias("overall"),
    )
    amount_sql = _kpi_term_sql("amount", "today")
    base_sql = _kpi_term_sql("base", "today")
    other_days_sql = f"{_kpi_term_sql('amount', 'overall')} - {amount_sql}"

    def get_top_contributor(dimension: str) -> list[Column]:
        top = F.max(F.when(F.col("by") == dimension, F.struct("explains", "part")))
        return [
            top.part.alias(f"top_{dimension}"),
            top.explains.alias(f"{dimension}_share"),
        ]

    return (
        salted_join(contributors, anomalies, ["flow"], census=breakdown)
        .withColumn("today", F.try_element_at("days", F.col("day")))
        .withColumn(
            "due",
            F.coalesce(ratio(base_sql, "base"), ratio(other_days_sql, "other_days")),
        )
        .withColumn(
            "explains", ratio(f"{amount_sql} - due * normal", "amount - normal")
        )
        .groupBy("flow", "day", "kpi", "amount", "base", "normal", "score")
        .agg(*get_top_contributor("message"), *get_top_contributor("domain"))
    )


def detect_kpi_anomalies(
    events: DataFrame,
    catalog: MetricCatalog,
    profiles: DataFrame,
    period: Period,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return one row per flow, day and KPI whose absolute ``score`` is at least ``threshold``.

    ``observed`` and ``expected`` are percentages for rates. ``message_share`` and ``domain_share``
    are the fractions of the deviation explained by ``top_message`` and ``top_domain`` (1 is 100%).
    """
    breakdown = checkpointed(
        _aggregate_by_message_and_domain(events, catalog, profiles, period)
    )
    anomalies = _score_daily_kpis(breakdown, period).filter(F.abs("score") >= threshold)

    def to_kpi_value(column: str) -> Column:
        return F.coalesce(percentage(column, "base"), column)

    return _with_top_contributors(anomalies, breakdown).select(
        "flow",
        "day",
        "kpi",
        F.when(F.col("score") > 0, "high").otherwise("low").alias("direction"),
        to_kpi_value("amount").alias("observed"),
        to_kpi_value("normal").alias("expected"),
        "score",
        "top_message",
        "message_share",
        "top_domain",
        "domain_share",
    )
