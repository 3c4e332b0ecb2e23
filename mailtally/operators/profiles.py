"""Merge nightly profile listings into the stored profiles and their consent history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtally.schemas import PROFILES

LISTED_FIELDS = ("title", "consent", "consent_timestamp")
LISTING_ORDER = ("run_date", "response_id", "item_no")


def get_latest_profile_items(items: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the ordering columns and ``fields`` of each profile's latest item, keeping nulls."""
    latest = F.max(F.struct(*LISTING_ORDER, *fields)).alias("newest")
    return items.groupBy("profile_id").agg(latest).select("profile_id", "newest.*")


def merge_profiles(stored: DataFrame, items: DataFrame) -> DataFrame:
    """Upsert the latest listed fields into the profiles and label each row with its ``action``.

    Profiles are never deleted, and columns absent from the listing keep their stored values.
    """
    fields = F.struct(*LISTED_FIELDS)
    updates = get_latest_profile_items(items, LISTED_FIELDS).select(
        "profile_id", fields.alias("new")
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "not_listed")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        stored.withColumn("old", fields)
        .join(updates, "profile_id", "full")
        .withColumns({name: F.coalesce(new, old)[name] for name in LISTED_FIELDS})
        .select(*PROFILES.names, action.alias("action"))
    )


def update_consent_versions(current: DataFrame, items: DataFrame) -> DataFrame:
    """Apply one later run's items to the ``current`` consent versions (SCD Type 2).

    The result contains the open versions and those closed by this run.
    """
    latest_consent = get_latest_profile_items(items, ["consent"]).select(
        "profile_id", "run_date", F.col("consent").alias("seen_consent")
    )
    has_version = F.col("valid_from").isNotNull()
    run_date = F.col("run_date")
    is_new_version = run_date.isNotNull() & ~(
        has_version & F.col("consent").eqNullSafe(F.col("seen_consent"))
    )
    versions = F.array(
        F.struct(
            "valid_from", F.when(is_new_version, run_date).alias("valid_to"), "consent"
        ),
        F.struct(
            F.when(is_new_version, run_date).alias("valid_from"),
            F.lit(None).cast("date").alias("valid_to"),
            F.col("seen_consent").alias("consent"),
        ),
    )
    return (
        current.join(latest_consent, "profile_id", "full")
        .select("profile_id", F.inline(versions))
        .filter(F.col("valid_from").isNotNull())
    )


def consent_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the consent version in effect for each profile on ``as_of_date``."""
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_date)
    return history.filter((F.col("valid_from") <= as_of_date) & not_expired).drop(
        "valid_to"
    )
