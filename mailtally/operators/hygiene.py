"""List hygiene: suppression lists, sends after unsubscribe and duplicate profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.functions.addresses import normalize_email
from mailtally.operators.audience import consent_time
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.events import has_person, has_time, is_metric, named_events
from mailtally.operators.skew import salted_join


def suppression_list(
    events: DataFrame, catalog: MetricCatalog, profiles: DataFrame
) -> DataFrame:
    """Return profiles that are unsubscribed or have any hard bounce or spam complaint."""
    complained = is_metric(v.MARKED_SPAM)
    flagged = (
        named_events(events, catalog, [v.BOUNCED, v.MARKED_SPAM])
        .filter(has_person() & (complained | (F.col("bounce_type") == v.HARD_BOUNCE)))
        .groupBy("profile_id")
        .agg(
            F.bool_or(~complained).alias("hard_bounced"),
            F.bool_or(complained).alias("complained"),
        )
    )
    unsubscribed = (F.col("consent") == v.UNSUBSCRIBED).alias("unsubscribed")
    return (
        profiles.select("profile_id", "email", unsubscribed)
        .join(flagged, "profile_id", "full")
        .fillna(False)
        .filter(F.col("unsubscribed") | F.col("hard_bounced") | F.col("complained"))
    )


def sends_after_unsubscribe(
    events: DataFrame, catalog: MetricCatalog, profiles: DataFrame, time_zone: str
) -> DataFrame:
    """Return unsubscribed profiles that received email after their consent timestamp."""
    unsubscribed = profiles.filter(F.col("consent") == v.UNSUBSCRIBED).select(
        "profile_id", consent_time(time_zone).alias("unsubscribed_at")
    )
    deliveries = (
        named_events(events, catalog, [v.RECEIVED])
        .filter(has_person() & has_time())
        .select("profile_id", "event_id", "event_time")
    )
    # Violations are rare, so it is cheaper to deduplicate after the join.
    return (
        salted_join(deliveries, unsubscribed, ["profile_id"])
        .filter(F.col("event_time") > F.col("unsubscribed_at"))
        .distinct()
        .groupBy("profile_id", "unsubscribed_at")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("event_time").alias("first_delivery"),
            F.max("event_time").alias("last_delivery"),
        )
    )


def duplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Find email addresses shared by multiple profiles and flag consent conflicts."""
    creation_order = F.struct(F.col("created").isNull(), "created", "profile_id")
    any_subscribed, any_unsubscribed = (
        F.bool_or(F.col("consent").eqNullSafe(state))
        for state in (v.SUBSCRIBED, v.UNSUBSCRIBED)
    )
    return (
        profiles.filter(F.trim("email") != "")
        .groupBy(normalize_email("email").alias("address"))
        .agg(
            F.count("*").alias("profile_total"),
            F.min(creation_order)["profile_id"].alias("oldest_profile_id"),
            (any_subscribed & any_unsubscribed).alias("consent_conflict"),
        )
        .filter(F.col("profile_total") > 1)
    )
