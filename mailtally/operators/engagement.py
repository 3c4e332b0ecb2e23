"""Email engagement metrics by message, segment, profile and sign-up cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.functions.dates import bucket_range, local_month, local_week
from mailtally.functions.numbers import money_total, percentage, ratio
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.events import (
    count_by_metric,
    has_person,
    is_attributed,
    is_metric,
    named_events,
    deduplicate_events,
)
from mailtally.operators.shaping import fill_gaps
from mailtally.operators.skew import salt_join_inputs
from mailtally.settings import Period

EMAIL_METRICS = (v.RECEIVED, v.OPENED, v.CLICKED)
SITE_METRICS = (v.ACTIVE_ON_SITE, v.VIEWED_PRODUCT, v.PLACED_ORDER)


def resolve_message() -> Column:
    """Return ``attributed_message`` for site events and ``message`` otherwise."""
    return F.when(is_metric(*SITE_METRICS), F.col("attributed_message")).otherwise(
        F.col("message")
    )


def order_value() -> Column:
    """Return ``value`` for orders only; other events, such as checkouts, also populate it."""
    return F.when(is_metric(v.PLACED_ORDER), F.col("value")).alias("value")


def _count(metric: str) -> Column:
    return F.count_if(is_metric(metric))


def _count_people(metric: str) -> Column:
    return F.count_if(is_metric(metric) & has_person())


def _scorecard_facts(events: DataFrame, period: Period) -> DataFrame:
    """Deduplicate deliveries and orders by event, others by metric, message, month and profile."""
    facts = events.select(
        "metric_id",
        "metric_name",
        resolve_message().alias("message"),
        local_month("event_time", period.zone).alias("month"),
        "profile_id",
        F.when(is_metric(v.RECEIVED, v.PLACED_ORDER), F.col("event_id")).alias(
            "event_id"
        ),
        order_value(),
    )
    return facts.distinct()


def message_scorecard(
    events: DataFrame, catalog: MetricCatalog, period: Period
) -> DataFrame:
    """Compute each message's engagement and revenue KPIs, relative to its own deliveries."""
    rate_numerators = {
        "open_rate": "opened",
        "click_rate": "clicked",
        "active_rate": "active",
        "viewed_rate": "viewed",
    }
    scorecard_events = named_events(
        events, catalog, EMAIL_METRICS + SITE_METRICS, period
    )
    return (
        _scorecard_facts(scorecard_events.filter(resolve_message() != ""), period)
        .groupBy("message")
        .agg(
            _count(v.RECEIVED).alias("delivered"),
            _count_people(v.OPENED).alias("opened"),
            _count_people(v.CLICKED).alias("clicked"),
            _count_people(v.ACTIVE_ON_SITE).alias("active"),
            _count_people(v.VIEWED_PRODUCT).alias("viewed"),
            money_total("value").alias("revenue"),
        )
        .withColumns(
            {
                rate: percentage(numerator, "delivered")
                for rate, numerator in rate_numerators.items()
            }
        )
        .withColumn("revenue_per_email", ratio("revenue", "delivered"))
    )


def segment_scorecard(
    events: DataFrame,
    catalog: MetricCatalog,
    segments: DataFrame,
    members: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute deliveries, open and click rates and email-attributed revenue per segment.

    Events are pre-aggregated, so the membership join fans out one row per profile, not per event.
    """
    count_metrics = {"delivered": v.RECEIVED, "opened": v.OPENED, "clicked": v.CLICKED}
    scorecard_events = named_events(
        events, catalog, [*EMAIL_METRICS, v.PLACED_ORDER], period
    ).filter(has_person() & (is_attributed() | ~is_metric(v.PLACED_ORDER)))
    profile_totals = (
        _scorecard_facts(scorecard_events, period)
        .groupBy("profile_id")
        .agg(
            *(_count(metric).alias(name) for name, metric in count_metrics.items()),
            F.sum("value").alias("revenue"),
        )
    )
    segment_totals = (
        members.select("segment_id", "profile_id")
        .distinct()
        .join(profile_totals, "profile_id", "left")
        .groupBy("segment_id")
        .agg(
            F.count("*").alias("members"),
            *(F.sum(name).alias(name) for name in count_metrics),
            money_total("revenue").alias("revenue"),
        )
    )
    return (
        segments.select("segment_id")
        .join(segment_totals, "segment_id", "left")
        .fillna(0)
        .withColumns(
            {
                "open_rate": percentage("opened", "delivered"),
                "click_rate": percentage("clicked", "delivered"),
                "revenue_per_email": ratio("revenue", "delivered"),
            }
        )
    )


def profile_engagement(
    events: DataFrame, catalog: MetricCatalog, profiles: DataFrame, period: Period
) -> DataFrame:
    """Return each profile's lifetime totals and deliveries since last engagement at period end."""
    lifetime_events = events.filter(
        has_person() & (F.col("event_time") < period.ends_at)
    )

    response_events = named_events(
        lifetime_events, catalog, [v.OPENED, v.CLICKED, v.PLACED_ORDER]
    )
    engaged_at = F.when(is_metric(v.OPENED, v.CLICKED), F.col("event_time")).alias(
        "engaged_at"
    )
    response_totals = (
        deduplicate_events(
            response_events, "profile_id", "metric_name", order_value(), engaged_at
        )
        .groupBy("profile_id")
        .agg(
            _count(v.OPENED).alias("opens"),
            _count(v.CLICKED).alias("clicks"),
            _count(v.PLACED_ORDER).alias("orders"),
            money_total("value").alias("revenue"),
            F.max("engaged_at").alias("last_engaged"),
        )
    )
    profile_totals = (
        profiles.select("profile_id")
        .join(response_totals, "profile_id", "left")
        .fillna(0)
    )

    # Salting replicates the profile rows of hot keys; the groupBy below collapses the copies.
    received_events = named_events(lifetime_events, catalog, [v.RECEIVED])
    salted_deliveries, replicated_profiles, join_keys = salt_join_inputs(
        deduplicate_events(received_events, "profile_id", "event_time"),
        profile_totals,
        ["profile_id"],
        census=received_events,
    )
    is_since_last_engagement = F.col("last_engaged").isNull() | (
        F.col("event_time") > F.col("last_engaged")
    )
    return (
        salted_deliveries.join(replicated_profiles, join_keys, "right")
        .groupBy(*profile_totals.columns)
        .agg(
            F.count("event_id").alias("deliveries"),
            F.count(F.when(is_since_last_engagement, F.col("event_id"))).alias(
                "deliveries_since_engaged"
            ),
        )
        .select(
            "profile_id",
            "deliveries",
            *profile_totals.columns[1:],
            "deliveries_since_engaged",
        )
    )


def frequency_fatigue(
    events: DataFrame, catalog: MetricCatalog, period: Period
) -> DataFrame:
    """Compute opens per email and opt-out rate by the number of emails received in a week."""
    metrics = {
        "emails": v.RECEIVED,
        "opens": v.OPENED,
        "left": v.UNSUBSCRIBED_FROM_LIST,
        "spam": v.MARKED_SPAM,
    }
    events_with_week = (
        named_events(events, catalog, metrics.values(), period)
        .filter(has_person())
        .withColumn("week", local_week("event_time", period.zone))
    )
    return (
        count_by_metric(events_with_week, ["profile_id", "week"], metrics)
        .filter(F.col("emails") > 0)
        .groupBy(F.col("emails").alias("emails_per_week"))
        .agg(
            F.count("*").alias("person_weeks"),
            F.sum("opens").alias("opens"),
            F.count_if(F.col("left") + F.col("spam") > 0).alias("opt_outs"),
        )
        .withColumn("opens_per_email", ratio("opens", "emails_per_week * person_weeks"))
        .withColumn("opt_out_rate", percentage("opt_outs", "person_weeks"))
    )


def cohort_retention(
    events: DataFrame, catalog: MetricCatalog, period: Period
) -> DataFrame:
    """Compute monthly retention, buyers and revenue for each cohort from its sign-up month on."""
    metrics = [v.SUBSCRIBED_TO_LIST, v.OPENED, v.CLICKED, v.PLACED_ORDER]
    profile_months = (
        named_events(events, catalog, metrics, period)
        .filter(has_person())
        .select(
            "profile_id",
            local_month("event_time", period.zone).alias("month"),
            "metric_name",
            F.when(is_metric(v.PLACED_ORDER), F.col("event_id")).alias("order_id"),
            order_value(),
        )
        .distinct()
        .groupBy("profile_id", "month")
        .agg(
            F.bool_or(is_metric(v.SUBSCRIBED_TO_LIST)).alias("joined"),
            F.bool_or(is_metric(v.OPENED, v.CLICKED)).alias("engaged"),
            F.bool_or(is_metric(v.PLACED_ORDER)).alias("bought"),
            F.sum("value").alias("value"),
        )
    )
    # Window partitions hold at most one row per month. Every member has a row in its cohort month.
    cohort = F.min(F.when(F.col("joined"), F.col("month"))).over(
        Window.partitionBy("profile_id")
    )
    cohort_size = F.sum("starters").over(Window.partitionBy("cohort"))
    cohort_activity = (
        profile_months.withColumn("cohort", cohort)
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", "month")
        .agg(
            F.count_if(F.col("month") == F.col("cohort")).alias("starters"),
            F.count_if("engaged").alias("engaged"),
            F.count_if("bought").alias("buyers"),
            money_total("value").alias("revenue"),
        )
    )
    months = bucket_range(F.col("cohort"), F.lit(period.last_day), "month")
    return (
        fill_gaps(cohort_activity, ["cohort"], "month", months)
        .select(
            "cohort",
            "month",
            cohort_size.alias("cohort_size"),
            "engaged",
            "buyers",
            "revenue",
        )
        .withColumn("retention", percentage("engaged", "cohort_size"))
    )
