"""Subscriber and segment membership jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtally.jobs.audience_tables import AudienceTables, compute_bucket_count
from mailtally.operators import audience, segments
from mailtally.settings import DEFAULTS, Settings
from mailtally.sources.account import Account
from mailtally.sources.responses import (
    filter_valid_rows,
    consent_items,
    filter_per_segment_pages,
)
from mailtally.storage.scratch import scratch_path


def consent_times_local(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each profile's shop-local consent time and whether it precedes the run date."""
    return audience.consent_times(Account(spark, data_dir, settings).profiles, settings)


def subscriber_roster(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List mailing list members with the reason each is or is not an existing subscriber."""
    account = Account(spark, data_dir, settings)
    return audience.mailing_list_members(
        account.profiles, account.segments, account.members, settings
    )


def segment_subscriber_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count subscribers and new subscribers per segment, and compare with its reported size."""
    account = Account(spark, data_dir, settings)
    return audience.subscriber_counts(
        account.profiles, account.segments, account.members, settings
    )


def subscriber_growth_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily sign-ups, unsubscribes and net list growth."""
    account = Account(spark, data_dir, settings)
    return audience.daily_growth(account.events, account.catalog, settings)


def segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiles shared by each pair of segments to find audiences emailed twice."""
    return segments.overlap(Account(spark, data_dir).members)


def segment_membership_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the profiles added to or removed from each fetched segment between nightly runs."""
    pages = filter_per_segment_pages(
        Account(spark, data_dir, settings).responses("profile_pages")
    )
    return segments.membership_changes(filter_valid_rows(consent_items(pages)))


def audience_tables_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    buckets: int | None = None,
    changes_only: bool = False,
) -> DataFrame:
    """Load profiles and memberships into co-bucketed tables and count consents per segment.

    ``Settings.audience_tables`` can then point to ``target``. With ``changes_only``, the load is
    incremental: ``data_dir`` contains only changed profiles, each with all its memberships, and
    other profiles are preserved. A full load derives ``buckets`` from the profile count by default.
    """
    account = Account(spark, data_dir)
    buckets = buckets or compute_bucket_count(account.profiles.count())
    tables = AudienceTables(spark, target or scratch_path(spark, "audience"), buckets)
    load = tables.apply_changes if changes_only else tables.replace
    load(account.profiles, account.members)
    return audience.consent_by_segment(tables.profiles.read(), tables.members.read())
