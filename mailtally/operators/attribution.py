"""Last-click and Markov chain alternatives to the platform's order attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.functions.dates import shift_timestamp
from mailtally.functions.numbers import ratio
from mailtally.models.markov import removal_effects
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.engagement import order_value, resolve_message
from mailtally.operators.events import (
    has_person,
    is_metric,
    named_events,
    deduplicate_events,
)
from mailtally.operators.skew import with_previous_non_null
from mailtally.settings import Period
from mailtally.storage.scratch import checkpointed

CLICK_WINDOW = timedelta(hours=120)


def last_click_audit(
    events: DataFrame,
    catalog: MetricCatalog,
    period: Period,
    window: timedelta = CLICK_WINDOW,
) -> DataFrame:
    """Compare each order's attributed message with the buyer's last click within ``window``."""
    event_time = F.col("event_time")
    is_order = F.col("is_order")
    in_scan_range = (
        event_time >= shift_timestamp(F.lit(period.starts_at), -window)
    ) & (event_time < period.ends_at)
    is_attributable_click = has_person() & (F.col("message") != "")
    is_eligible = F.when(is_order, event_time >= period.starts_at).otherwise(
        is_attributable_click
    )
    touchpoints = deduplicate_events(
        named_events(events.filter(in_scan_range), catalog, [v.CLICKED, v.PLACED_ORDER])
        .withColumns(
            {"is_order": is_metric(v.PLACED_ORDER), "message": resolve_message()}
        )
        .filter(is_eligible),
        "profile_id",
        "event_time",
        "is_order",
        "message",
        order_value(),
    )
    # Clicks sort first on timestamp ties, so an order can be attributed to a simultaneous click.
    click = F.when(~is_order, F.struct("event_time", "message"))
    with_last_click = with_previous_non_null(
        touchpoints, "profile_id", ["is_order", "event_id"], click, "click"
    )
    in_click_window = F.col("click.event_time") >= shift_timestamp(event_time, -window)

    attributed = F.col("attributed_message")
    clicked = F.col("clicked_message")
    verdict = (
        F.when((attributed == "") & (clicked == ""), "neither")
        .when(attributed == "", "click_only")
        .when(clicked == "", "platform_only")
        .when(attributed == clicked, "same")
        .otherwise("different")
    )
    return (
        with_last_click.filter(is_order)
        .select(
            "event_id",
            F.col("message").alias("attributed_message"),
            F.when(in_click_window, F.col("click.message"))
            .otherwise("")
            .alias("clicked_message"),
            "value",
        )
        .withColumn("verdict", verdict)
    )


def journey_steps(
    events: DataFrame, catalog: MetricCatalog, period: Period
) -> DataFrame:
    """Count transitions from a click in the ``source`` flow to a click in the ``target`` flow.

    A journey is a profile's sequence of clicks up to an order. A null source marks its start, and a
    null target its order. A click with no outgoing transition ends a non-converting journey.
    """
    touchpoints = deduplicate_events(
        named_events(events, catalog, [v.CLICKED, v.PLACED_ORDER], period).filter(
            has_person()
        ),
        "profile_id",
        "event_time",
        F.when(is_metric(v.CLICKED), F.col("flow")).alias("target"),
    )
    return (
        with_previous_non_null(
            touchpoints, "profile_id", ["event_id"], F.struct("target"), "previous"
        )
        .select(F.col("previous.target").alias("source"), "target")
        .filter(F.col("source").isNotNull() | F.col("target").isNotNull())
        .groupBy("source", "target")
        .agg(F.count("*").alias("steps"))
    )


def removal_attribution(
    events: DataFrame, catalog: MetricCatalog, period: Period
) -> DataFrame:
    """Attribute conversions to flows in proportion to their Markov removal effects."""
    steps = checkpointed(journey_steps(events, catalog, period))
    flow_effects = removal_effects(steps)
    conversions = steps.filter(F.col("target").isNull()).agg(F.sum("steps")).scalar()
    total_effect = flow_effects.agg(F.sum("removal_effect")).scalar()
    return flow_effects.withColumn("all_effects", total_effect).select(
        F.col("state").alias("flow"),
        F.col("entries").alias("touches"),
        "removal_effect",
        (ratio("removal_effect", "all_effects") * F.zeroifnull(conversions)).alias(
            "credited_orders"
        ),
    )
