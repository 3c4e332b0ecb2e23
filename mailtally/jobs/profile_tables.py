"""Update the profile and consent history tables from the nightly listings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.jobs.arrivals import find_changed_days, compute_daily_checksums
from mailtally.operators.profiles import update_consent_versions, merge_profiles
from mailtally.schemas import PROFILES, STRING, extend_struct
from mailtally.sources.responses import (
    filter_valid_rows,
    consent_items,
    filter_listing_pages,
    profile_items,
)
from mailtally.storage.table import Table

_OBSERVATION_SCHEMA = (
    "profile_id string, response_id bigint, item_no int, consent string, run_date date"
)


def profile_table(spark: SparkSession, path: str) -> Table:
    """Return the profile table, where ``action`` records what the last merge did to each row."""
    return Table(spark, path, extend_struct(PROFILES, action=STRING))


def merge_listings(
    profiles: Table, snapshot: DataFrame, pages: DataFrame, after: date
) -> None:
    """Merge listings from runs later than ``after``. A new table is seeded from ``snapshot``."""
    items = filter_valid_rows(
        profile_items(filter_listing_pages(pages).filter(F.col("run_date") > after))
    )
    profiles.replace(
        merge_profiles(profiles.read() if profiles.exists() else snapshot, items)
    )


def consent_history_table(spark: SparkSession, path: str) -> Table:
    """Return the consent history, partitioned by ``valid_to`` so runs rewrite only current rows."""
    schema = "profile_id string, valid_from date, valid_to date, consent string"
    return Table(spark, path, schema, "valid_to", rebalance=False)


def _merge_observations(observations: Table, listings: DataFrame) -> None:
    """Merge the runs whose responses changed, keeping the latest item per profile and run."""
    stored_checksums = observations.notes.get("taken_in", {})
    checksums = compute_daily_checksums(listings, "run_date", "response_id")
    if changed_runs := find_changed_days(checksums, stored_checksums):
        items = filter_valid_rows(
            consent_items(listings.filter(F.col("run_date").isin(changed_runs)))
        )
        combined = observations.read(changed_runs).unionByName(
            items.select(*observations.schema.names)
        )
        latest = F.max(F.struct("response_id", "item_no", "consent")).alias("last")
        merged = (
            combined.groupBy("run_date", "profile_id").agg(latest).select("*", "last.*")
        )
        observations.replace(
            merged, changed_runs, taken_in={**stored_checksums, **checksums}
        )


def update_consent_history(history: Table, pages: DataFrame) -> None:
    """Apply the runs in ``pages`` that are new or have new responses, oldest first.

    Each run's observations are stored in a side table. When a page or an entire run arrives late,
    the history is rolled back to before that run and replayed, even if other pages were deleted.
    """
    observations = history.side_table(
        "sightings", _OBSERVATION_SCHEMA, partition_by="run_date", rebalance=False
    )
    _merge_observations(observations, filter_listing_pages(pages))
    checksums = observations.notes.get("taken_in", {})
    applied = history.notes.get("applied", {})
    while pending := find_changed_days(checksums, applied):
        run_date = pending[0]
        affected_partitions = [
            None,
            *(day for day in map(date.fromisoformat, checksums) if day >= run_date),
        ]
        prior_versions = history.read(affected_partitions).filter(
            F.col("valid_from") < run_date
        )
        applied = {
            day: checksum for day, checksum in checksums.items() if day <= str(run_date)
        }
        history.replace(
            update_consent_versions(prior_versions, observations.read([run_date])),
            affected_partitions,
            applied=applied,
        )
