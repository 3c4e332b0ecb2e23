"""Mailing list membership, consent status and subscriber growth."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.errors import DataQualityError
from mailtally.functions.dates import (
    format_local_timestamp,
    local_day,
    start_of_day,
    parse_iso_timestamp,
)
from mailtally.functions.numbers import total
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.events import has_person, is_metric, named_events
from mailtally.operators.shaping import calendar_buckets, fill_gaps, union_by_name
from mailtally.operators.skew import filter_by_keys
from mailtally.settings import Settings

AUDIENCE_COUNTERS = ("unsubscribed_count", "subscriber_count", "new_subscriber_count")


def consent_time(zone: str) -> Column:
    """Parse the timestamp of a profile's current consent; null if it is missing or invalid."""
    return parse_iso_timestamp("consent_timestamp", zone)


def subscribed_before(day: Column, zone: str) -> Column:
    """Return whether a profile is subscribed with a consent time before the start of ``day``."""
    return (F.col("consent") == v.SUBSCRIBED) & (
        consent_time(zone) < start_of_day(day, zone)
    )


def consent_times(profiles: DataFrame, settings: Settings) -> DataFrame:
    """Return each profile's consent time, parse status, local time and run-day cutoff flag."""
    consent_ts = F.col("consent_time")
    status = (
        F.when(F.col("consent_timestamp").isNull(), "missing")
        .when(consent_ts.isNotNull(), "valid")
        .otherwise("invalid")
    )
    return profiles.withColumn("consent_time", consent_time(settings.zone)).select(
        "profile_id",
        status.alias("status"),
        consent_ts,
        format_local_timestamp(consent_ts, settings.zone).alias("local_time"),
        (consent_ts < start_of_day(F.lit(settings.run_day), settings.zone)).alias(
            "before_cutoff"
        ),
    )


def mailing_list(
    segments: DataFrame, members: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the segments matching the configured mailing list name, and their memberships."""
    list_segments = segments.filter(F.col("name") == settings.segment_name)
    if settings.strict and (match_count := list_segments.count()) != 1:
        raise DataQualityError(
            f"{match_count} segments are named {settings.segment_name!r}, not one"
        )
    return list_segments, filter_by_keys(members, list_segments, "segment_id")


def subscriber_counts(
    profiles: DataFrame, segments: DataFrame, members: DataFrame, settings: Settings
) -> DataFrame:
    """Count total, existing and new subscribers per segment as of the run day.

    The platform's reported size takes precedence over the member count. New subscribers are the
    total minus existing subscribers, so members without a valid consent time count as new, and a
    stale reported size can make the result negative.
    """
    existing_subscribers = profiles.filter(
        subscribed_before(F.lit(settings.run_day), settings.zone)
    )
    member_counts = (
        members.select("segment_id", "profile_id")
        .distinct()
        .join(
            existing_subscribers.select("profile_id", F.lit(True).alias("existing")),
            "profile_id",
            "left",
        )
        .groupBy("segment_id")
        .agg(
            F.count("*").alias("members"),
            F.count("existing").alias("existing_subscribers"),
        )
    )
    segment_size = F.coalesce("profile_count", "members")
    return (
        segments.join(member_counts, "segment_id", "left")
        .fillna(0, ["members", "existing_subscribers"])
        .select(
            "segment_id",
            "members",
            (F.col("profile_count") - F.col("members")).alias("count_gap"),
            segment_size.alias("subscriber_count"),
            "existing_subscribers",
            (segment_size - F.col("existing_subscribers")).alias(
                "new_subscriber_count"
            ),
        )
    )


def consent_by_segment(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """Count each segment's members: in total, with a profile, subscribed and unsubscribed."""
    profile_consent = profiles.select(
        "profile_id", "consent", F.lit(True).alias("has_profile")
    )
    return (
        members.distinct()
        .join(profile_consent, "profile_id", "left")
        .groupBy("segment_id")
        .agg(
            F.count("*").alias("members"),
            F.count("has_profile").alias("with_profile"),
            F.count_if(F.col("consent") == v.SUBSCRIBED).alias("subscribed"),
            F.count_if(F.col("consent") == v.UNSUBSCRIBED).alias("unsubscribed"),
        )
    )


def audience_counters(
    profiles: DataFrame,
    segments: DataFrame,
    members: DataFrame,
    catalog: MetricCatalog,
    settings: Settings,
) -> DataFrame:
    """Return a single row with the report's three audience counters.

    The counters are a current snapshot, independent of the reporting period. If the account has no
    subscribe or unsubscribe metric, the matching counters are 0 and their tables are not scanned.
    """
    list_counts = subscriber_counts(
        profiles, *mailing_list(segments, members, settings), settings
    )
    unsubscribed = profiles.filter(F.col("consent") == v.UNSUBSCRIBED).select(
        F.lit(1).alias("unsubscribed_count")
    )
    partial_counts = [
        unsubscribed.filter(F.lit(catalog.lists(v.UNSUBSCRIBED_FROM_LIST))),
        list_counts.filter(F.lit(catalog.lists(v.SUBSCRIBED_TO_LIST))),
    ]
    return union_by_name(partial_counts).agg(
        *(total(name).alias(name) for name in AUDIENCE_COUNTERS)
    )


def mailing_list_members(
    profiles: DataFrame, segments: DataFrame, members: DataFrame, settings: Settings
) -> DataFrame:
    """Return mailing list members with a status explaining whether they count as existing."""
    _, list_members = mailing_list(segments, members, settings)
    consent_ts = F.col("consent_time")
    status = (
        F.when(~F.col("consent").eqNullSafe(v.SUBSCRIBED), "not_subscribed")
        .when(consent_ts.isNull(), "no_valid_time")
        .when(
            consent_ts < start_of_day(F.lit(settings.run_day), settings.zone),
            "existing",
        )
        .otherwise("new")
    )
    profile_statuses = profiles.withColumn(
        "consent_time", consent_time(settings.zone)
    ).select("profile_id", status.alias("status"), "email")
    return (
        list_members.select("segment_id", "profile_id")
        .distinct()
        .join(profile_statuses, "profile_id", "left")
        .fillna({"status": "no_profile"})
        .select("segment_id", "profile_id", "status", "email")
    )


def daily_growth(
    events: DataFrame, catalog: MetricCatalog, settings: Settings
) -> DataFrame:
    """Count profiles that subscribed or unsubscribed per shop-local day, with a running net."""
    period = replace(settings.period, zone=settings.zone)
    daily_changes = (
        named_events(
            events, catalog, [v.SUBSCRIBED_TO_LIST, v.UNSUBSCRIBED_FROM_LIST], period
        )
        .filter(has_person())
        .select(
            local_day("event_time", period.zone).alias("day"),
            "metric_name",
            "profile_id",
        )
        .distinct()
        .groupBy("day")
        .agg(
            F.count_if(is_metric(v.SUBSCRIBED_TO_LIST)).alias("joined"),
            F.count_if(is_metric(v.UNSUBSCRIBED_FROM_LIST)).alias("departed"),
        )
    )
    # The unpartitioned window is safe because there is only one row per day.
    return (
        fill_gaps(daily_changes, [], "day", calendar_buckets(period))
        .withColumn("net", F.col("joined") - F.col("departed"))
        .withColumn("running_net", F.sum("net").over(Window.orderBy("day")))
    )
