"""Raw event ingestion and data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mailtally.jobs import event_loads
from mailtally.jobs.compaction import MAX_WRITES_PER_PARTITION, compact
from mailtally.jobs.monthly_aggregate import merge_loads, monthly_aggregate_table
from mailtally.jobs.people_sets import ProfileSets
from mailtally.operators import bitmaps, event_quality
from mailtally.settings import DEFAULTS, Settings
from mailtally.sources.account import Account
from mailtally.storage.scratch import scratch_path


def event_log_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    recorded_since: date | None = None,
    most_writes: int = MAX_WRITES_PER_PARTITION,
) -> DataFrame:
    """Load raw events into the cleaned, date-partitioned log, for use as ``Settings.event_log``.

    Nightly loads pass ``recorded_since``, a UTC date, to skip events already ingested. Partitions
    appended to by more than ``most_writes`` loads are compacted into a few sorted files.
    """
    account = Account(spark, data_dir)
    event_log = event_loads.event_log_table(
        spark, target or scratch_path(spark, "event-log")
    )
    has_earlier_loads = event_log.exists()
    event_loads.load_event_log(
        event_log, account.events, account.catalog, recorded_since
    )
    if has_earlier_loads:
        compact(event_log, most_writes)
    return event_log.read()


def monthly_aggregate_late_merge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    loads: Sequence[date] | None = None,
    at_once: bool = False,
) -> DataFrame:
    """Merge loads into the stored monthly aggregate by flow, correcting for late-arriving events.

    A load contains all events recorded in one month. ``loads`` selects the months (default: all).
    The table is updated after each load, or in a single batch if ``at_once`` is set.
    """
    events = Account(spark, data_dir, settings).events
    table = monthly_aggregate_table(spark, target or scratch_path(spark, "monthly"))
    merge_loads(table, events, settings.period, loads, at_once)
    return table.read().drop("shares")


def _load_people_bitmaps(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    target: str | None,
    loads: Sequence[date] | None,
) -> DataFrame:
    target = target or scratch_path(spark, "monthly")
    monthly_aggregate_late_merge(spark, data_dir, settings, target, loads, at_once=True)
    return ProfileSets(monthly_aggregate_table(spark, target)).bitmaps.read()


def monthly_reach(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    loads: Sequence[date] | None = None,
) -> DataFrame:
    """Compute each metric's exact monthly reach: first-time, retained and reactivated profiles.

    Merges ``loads`` into the monthly aggregate at ``target``, then reads only its bitmaps.
    """
    return bitmaps.monthly_reach(
        _load_people_bitmaps(spark, data_dir, settings, target, loads)
    )


def flow_exclusive_reach(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    loads: Sequence[date] | None = None,
) -> DataFrame:
    """Compute exact reach per metric and flow over the period, and the part unique to each flow.

    Merges ``loads`` into the monthly aggregate at ``target``, then reads only its bitmaps.
    """
    return bitmaps.exclusive_reach(
        _load_people_bitmaps(spark, data_dir, settings, target, loads)
    )


def recipient_response(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    loads: Sequence[date] | None = None,
) -> DataFrame:
    """Count how many of each flow's recipients in a month opened, clicked or ordered.

    The report's rates compare different populations, so they can exceed 100%. These rates cannot.
    Merges ``loads`` into the monthly aggregate at ``target``, then intersects its bitmaps.
    """
    profile_bitmaps = _load_people_bitmaps(spark, data_dir, settings, target, loads)
    return bitmaps.recipient_response(profile_bitmaps, Account(spark, data_dir).catalog)


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late-arriving and incomplete events per day and metric."""
    return event_quality.audit(Account(spark, data_dir).events)
