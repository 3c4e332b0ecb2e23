"""Profile-level jobs: stored state, engagement, consent and suppression."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mailtally.jobs import profile_tables
from mailtally.jobs.erasure import PersonalDataTables, purge
from mailtally.operators import buyers, engagement, erasure, hygiene
from mailtally.operators.profiles import LISTED_FIELDS, consent_as_of
from mailtally.settings import DEFAULTS, Settings, start_of_day
from mailtally.sources.account import Account
from mailtally.storage.scratch import scratch_path
from mailtally.storage.table import Table


def profile_snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    listed_after: date = DEFAULTS.run_day,
    parsed_responses: str | None = None,
) -> DataFrame:
    """Merge newly landed profiles into the stored profile table.

    ``listed_after`` is the watermark: the last day reflected in the table or its initial snapshot.
    """
    account = Account(spark, data_dir, Settings(parsed_responses=parsed_responses))
    table = profile_tables.profile_table(
        spark, target or scratch_path(spark, "profiles")
    )
    pages = account.responses("profile_pages")
    profile_tables.merge_listings(table, account.profiles, pages, listed_after)
    return table.read().select("profile_id", "email", *LISTED_FIELDS, "action")


def consent_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_days: Sequence[date] | None = None,
    parsed_responses: str | None = None,
) -> DataFrame:
    """Update the consent history table, which supports point-in-time audience queries."""
    table = profile_tables.consent_history_table(
        spark, target or scratch_path(spark, "consent")
    )
    account = Account(spark, data_dir, Settings(parsed_responses=parsed_responses))
    profile_tables.update_consent_history(
        table, account.responses("profile_pages", run_days)
    )
    return table.read()


def audience_on_day(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Update the history at ``target`` and return each profile's consent as of the run day."""
    history = consent_history(
        spark, data_dir, target, parsed_responses=settings.parsed_responses
    )
    return consent_as_of(history, settings.run_day)


def suppression_list(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the stored list of profiles that must not be emailed.

    Always reads the raw events, because a complaint counts even if it has no timestamp.
    """
    account = Account(spark, data_dir)
    suppressed = hygiene.suppression_list(
        account.events, account.catalog, account.profiles
    )
    table = Table(spark, target or scratch_path(spark, "suppressed"), suppressed.schema)
    table.replace(suppressed)
    return table.read()


def sends_after_unsubscribe(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find profiles that were emailed after unsubscribing."""
    account = Account(spark, data_dir, settings)
    return hygiene.sends_after_unsubscribe(
        account.events, account.catalog, account.profiles, settings.zone
    )


def duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email addresses shared by multiple profiles.

    These duplicates inflate counts and can hide an unsubscribe.
    """
    return hygiene.duplicate_profiles(Account(spark, data_dir).profiles)


def profile_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate deliveries, opens, clicks, orders and lifetime revenue per profile."""
    account = Account(spark, data_dir, settings)
    return engagement.profile_engagement(
        account.events, account.catalog, account.profiles, settings.period
    )


def customer_rfm_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5 against all buyers."""
    account = Account(spark, data_dir, settings)
    return buyers.rfm_segments(account.events, account.catalog, settings.period)


def erased_profiles_purge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    profile_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Purge erased profiles from the stored events, memberships and pages, and return a receipt.

    The tables are stored under ``target`` and initialized as copies of the account's tables. If
    ``profile_ids`` is omitted, purges profiles that are missing from the snapshot but have a
    membership or an event recorded before the run day. Purged data remains in the replaced files
    until ``_replaced`` is emptied.
    """
    account = Account(spark, data_dir)
    tables = PersonalDataTables(spark, target or scratch_path(spark, "personal"))
    tables.take_over(account)
    if profile_ids is None:
        stored_dfs = tables.events.read(), tables.members.read()
        day_start = start_of_day(settings.run_day, settings.zone)
        erased_ids = erasure.vanished(account.profiles, *stored_dfs, day_start)
    else:
        erased_ids = spark.createDataFrame(
            pa.table({"profile_id": pa.array(profile_ids, pa.string())})
        )
    purge(tables, erased_ids)
    return tables.receipt()
